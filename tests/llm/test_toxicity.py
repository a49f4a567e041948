"""The Kneser-Ney models match the textbook formula and detect synthetic insults in unseen texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import external_data_dir
from tests.llm.corpus import by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.batches import Texts
from tillmark.llm.ngrams import Table, byte_ngrams
from tillmark.llm.toxicity import (
    DISCOUNT,
    fit_toxicity_model,
    build_kneser_ney_models,
    score_toxicity,
)
from tillmark.sources.tables import create_small_dataframe

LABELLED_SCHEMA = "text string, toxic int"


def _reference_ngram_probability(ngram, counts, pooled_counts):
    if not ngram:
        return 1 / 256
    continuation_counts = Counter(observed[1:] for observed in pooled_counts)
    lower_order_prob = _reference_ngram_probability(
        ngram[1:], continuation_counts, continuation_counts
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def _generate_toxic_text(seed, suffixes):
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(3):
        insult = rng.choice(["grubz", "snarf"]) + rng.choice(suffixes)
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


def test_classes_back_off_to_shared_continuation_counts():
    texts = [b"tane tanero ta mi", b"grub tane grubs"]
    class_tables = [Table.tally(byte_ngrams(Texts.of([text]), 3)) for text in texts]
    padded = [b"\xff\xff" + text for text in texts]
    reference_counts = [
        Counter(text[i : i + 3] for i in range(len(text) - 2)) for text in padded
    ]
    pooled_counts = reference_counts[0] + reference_counts[1]
    for model, counts in zip(
        build_kneser_ney_models(class_tables, 3), reference_counts
    ):
        for context in (b"ta", b"ru", b"zn", b"zz", b"\xff\xff"):
            ngrams = [context + bytes([byte]) for byte in range(256)]
            probs = np.exp2(-model.bits(np.array(list(map(int.from_bytes, ngrams)))))
            assert probs == pytest.approx(
                [
                    _reference_ngram_probability(ngram, counts, pooled_counts)
                    for ngram in ngrams
                ]
            )
            assert probs.sum() == pytest.approx(1)


def test_flags_unseen_insult_variants_but_not_rare_or_repeated_words(spark):
    rows = [(generate_prose(n, 80), 0) for n in range(300)] + [
        (None, 1),
        ("snarf", None),
        ("snarf", 2),
    ]
    rows += [(_generate_toxic_text(n, ["", "er", "ish"]), 1) for n in range(300, 360)]
    model = fit_toxicity_model(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
    toxic = [
        _generate_toxic_text(900, ["ling", "o"]).upper(),
        f"{'tane ' * 300_000}grubz snarf",
    ]
    non_toxic = [
        None,
        "",
        "12 34",
        generate_prose(901, 80),
        f"{generate_prose(902, 80)} jyxwq 🛒",
        "romi " * 500,
    ]
    scored_rows = by_id(
        score_toxicity(create_documents_df(spark, toxic + non_toxic), model)
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic) + [0] * len(
        non_toxic
    )
    assert (
        all(0 <= row.score <= 1 for row in scored_rows) and scored_rows[2].margin == 0
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_a_single_class_predicts_non_toxic(spark, label):
    labelled_df = create_small_dataframe(
        spark,
        [(_generate_toxic_text(n, [""]), label) for n in range(200)],
        LABELLED_SCHEMA,
    )
    scored_df = score_toxicity(labelled_df, fit_toxicity_model(labelled_df))
    assert {row.predicted for row in scored_df.collect()} == {0}


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = external_data_dir("sf0.1")
    scored_df = jobs.rate_toxicity(spark, data_dir).join(
        jobs.load(spark, data_dir, "labels"), "doc_id"
    )
    toxic, score = map(
        np.array, scored_df.filter("held_out").select("toxic", "score").toArrow()
    )
    assert np.mean(score[toxic == 1, None] > score[toxic == 0]) >= 0.95
    assert (
        np.mean(score[toxic == 1] >= 0.5) >= 0.7
        and np.mean(score[toxic == 0] >= 0.5) <= 0.02
    )
