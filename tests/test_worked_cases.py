"""Check reports against hand-computed results on a small synthetic dataset with ties and nulls."""

from datetime import date, datetime

import pytest

from tests.helpers import collect_sorted_rows, write_tables
from tillmark.jobs import JOBS

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)

PAYMENTS = [
    *[("Big Shop", "BIG SHOP")] * 10,
    ("ash", "Ash&Elm ash and elm"),
    ("Ash", "(Ash&Elm) ash and elm!"),
    ("Ash", None),
    ("ash", "None"),
    ("ash", None),
    (None, "the BIG shop"),
]

PREDICTIONS = [
    *[("b", "Big Shop", "__label__Big-Shop")] * 2,
    *[
        ("b", "Big Shop", f"__label__{wrong_label}")
        for wrong_label in ("z", "z", "y", "x", "")
    ],
    ("b", "Big Shop", None),
    ("b", "Ash", "__label__Ash"),
    ("b", "ash", "__label__Ash"),
    ("b", "No-Rows", "__label__No-Rows"),
    ("b", None, "__label__Ash"),
    ("c", "Ash", "__label____label__Ash"),
    ("a", "ash", "ash"),
]

TRAINING_LINES = [
    "__label__A p p q",
    "__label__A q r s t u",
    "__label__B p",
    "v",
    "__label__A __label__B w",
]

BRANDS = ["Ash & Elm", "ELM", "&!", None, "Sho"]

RUN_SETTINGS = {"a": {"dim": 7}, "b": None, "c": {"lr": 0.5}, "idle": None}

INPUT_ROWS = {
    "card_transactions": [
        (n, JANUARY, *row, 1.0, 1, FEBRUARY) for n, row in enumerate(PAYMENTS)
    ],
    "prediction_log": [
        (n, run, JANUARY, *rest) for n, (run, *rest) in enumerate(PREDICTIONS)
    ],
    "model_runs": [(run, JANUARY, settings) for run, settings in RUN_SETTINGS.items()],
    "merchants": [(n, name, None) for n, name in enumerate(BRANDS)],
    "training_lines": [
        (n, None, text) for n, text in enumerate([*TRAINING_LINES, None])
    ],
    "narrative_requests": [
        (1, JANUARY, "p v v"),
        (2, JANUARY, "w"),
        (3, FEBRUARY, None),
    ],
}

EXPECTED_RESULTS = {
    "run_leaderboard": [
        ("a", 0.1, 7, 5, 5, 1, 1.0, 1),
        ("c", 0.5, 100, 5, 5, 1, 1.0, 2),
        ("b", 0.1, 100, 5, 5, 1, (2 / 8 + 1 + 0 + 0) / 4, 3),
        ("idle", 0.1, 100, 5, 5, 1, None, None),
    ],
    "accuracy_by_class_size": [
        ("a", 1, 1, 1, 1.0),
        ("b", 0, 1, 1, 0.0),
        ("b", 1, 2, 2, 0.5),
        ("b", 10, 1, 8, 0.25),
        ("c", 1, 1, 1, 1.0),
    ],
    "confusion_pairs": [
        ("b", "Big Shop", 1, "z", 2, 2 / 8),
        ("b", "Big Shop", 2, "", 1, 1 / 8),
        ("b", "Big Shop", 3, "x", 1, 1 / 8),
        ("b", "ash", 1, "Ash", 1, 1.0),
        ("b", "No-Rows", 1, "No Rows", 1, 1.0),
    ],
    "sampling_parameter_sweep": [
        (size, threshold, num_retained, 3 - num_retained, 0, num_rows, num_rows)
        for size in (100, 1000, 5000)
        for threshold, num_retained, num_rows in [
            (1, 3, 15),
            (10, 1, 10),
            (100, 0, 0),
            (1000, 0, 0),
        ]
    ],
    "top_words_per_label": [
        ("__label__A", 1, "q", 2, 1.0),
        *[("__label__A", rank, word, 1, 2 / 3) for rank, word in enumerate("rstu", 2)],
        ("__label__B", 1, "p", 1, 2 / 3),
    ],
    "unseen_word_rate": [
        (date(2024, 1, 1), 2, 4, 3, 0.75, 1),
        (date(2024, 2, 1), 1, 0, 0, None, 1),
    ],
    "find_brand_mentions": [
        (tr_id, brand_id, first_position)
        for tr_id in (10, 11)
        for brand_id, first_position in [(0, 1), (1, 3), (2, 2)]
    ],
    "ambiguous_narratives": [
        ("Ash and Elm ash and elm", 2, 2, "Ash", 1),
        ("None", 2, 3, "ash", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, tmp_path, name):
    actual = collect_sorted_rows(
        JOBS[name](spark, write_tables(tmp_path, INPUT_ROWS).folder)
    )
    assert sorted(actual, key=repr) == sorted(EXPECTED_RESULTS[name], key=repr)
