"""Small input tables of edge-case rows. All names, cards and texts are synthetic test data."""

import random
from datetime import datetime, timedelta

START_TIME = datetime(2024, 1, 28)

FREQUENT_MERCHANTS = ["Quill Books", "Ash & Elm", "Nine-Stop", ""]
RARE_MERCHANTS = [
    "Quill  Books",
    "quill books",
    "Quill-Books",
    "Quill Books",
    " \t",
    "Café Öl",
    "__label__Inn",
    "ab",
    "商店",
    "Ａ wide",
    "🛒 cart",
    "Line\nBreak",
    "Long " * 60,
]

NARRATIVE_SUFFIXES = [
    "",
    " 2021-03-04",
    " 12 March 2021 10:30 pm",
    " 3rd of May\n",
    " 12.99 gbp",
    " 12.50 gbp",
    " (LEEDS) xxxx 1234",
    " xx/xx/2021",
    "\t10H30\r\nREF 7",
    " ١٢:٣٠ 2٠21",
    " 1 May '21 🛒",
    " LEEDS",
    " LEEDS LEEDS LEEDS",
]
NARRATIVES_WITHOUT_MERCHANT = [
    None,
    "",
    " ",
    "None",
    "PAYMENT",
    "10:15",
    "&",
    "word " * 400,
]


def generate_all_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "card_transactions": _generate_transactions(rng),
        "transaction_corrections": _corrections(rng),
        "training_lines": _generate_training_lines(rng),
        "narrative_requests": _generate_requests(rng),
        "prediction_log": _generate_predictions(rng),
        "merchants": [
            (merchant_id, name, "retail")
            for merchant_id, name in enumerate(
                [*FREQUENT_MERCHANTS, *RARE_MERCHANTS, "Quill Books", "Elm", "--", None]
            )
        ],
        "merchant_rates": [
            (1, "Quill Books", 0.0),
            (2, "Quill Books", 0.5),
            (3, "Quill Books", 1.5),
            (4, "Ash & Elm", 1.0),
            (5, "Ash & Elm", float("nan")),
            (6, "Nine-Stop", 0.0),
            (7, "", None),
            (8, None, 1.0),
            (9, "Unknown", 1.0),
            (10, "ab", -0.1),
        ],
        "model_runs": [
            (
                "a",
                START_TIME,
                {"lr": 0.5, "dim": 10, "epochs": 1, "word_ngrams": 2, "min_count": 3},
            ),
            ("b", START_TIME, {"dim": 50}),
            ("unscored", START_TIME, None),
        ],
    }


def _random_merchant(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices([FREQUENT_MERCHANTS, RARE_MERCHANTS, [None]], [16, 3, 1])[0]
    )


def _random_narrative(rng: random.Random, merchant: str | None) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(NARRATIVES_WITHOUT_MERCHANT)
    return (merchant or "CORNER SHOP").upper() + rng.choice(NARRATIVE_SUFFIXES)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random time on the half hour, from a range spanning a daylight saving transition."""
    return START_TIME + timedelta(hours=rng.randrange(0, 60 * 24, 2), minutes=30)


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for tr_id in [*range(-3, 640), 2**62]:
        merchant = _random_merchant(rng)
        purchased_at = _random_timestamp(rng)
        row = (
            tr_id,
            None if rng.random() < 0.03 else purchased_at,
            merchant,
            _random_narrative(rng, merchant),
            rng.choice([None, 0.0, -4.5, 12.99, float("nan")]),
            rng.choice([None, 1, 1, 1, 1, 1, 2, 3, 4, 5, -6]),
            purchased_at + timedelta(hours=rng.choice([-2, 1, 1, 24, 25, 900])),
        )
        rows += [row] * rng.choice([1] * 20 + [2, 3])
    hot_key_row = (9000, START_TIME, "Quill Books", "QUILL BOOKS", 1.0, 1, START_TIME)
    rows += [hot_key_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _corrections(rng: random.Random) -> list[tuple]:
    rows = []
    for correction_id in range(120):
        operation = rng.choice(["upsert"] * 4 + ["delete", "delete", "UPSERT", None])
        merchant = _random_merchant(rng)
        payload = (
            rng.choice([None, START_TIME]),
            merchant,
            _random_narrative(rng, merchant),
            2.5,
        )
        tr_id = rng.choice([rng.randrange(40), rng.randrange(5000, 5010)])
        metadata = (
            correction_id,
            tr_id,
            START_TIME + timedelta(days=40 * rng.randrange(3)),
            operation,
        )
        rows += [
            metadata + ((None,) * 4 if operation == "delete" else payload)
        ] * rng.choice([1, 1, 2])
    return rows


def _encode_label(merchant: str) -> str:
    return "__label__" + "-".join(merchant.split(" ")).replace("\n", "-").replace(
        "\t", ""
    )


def _generate_training_lines(rng: random.Random) -> list[tuple]:
    lines = [
        ("ab", None),
        ("ab", ""),
        ("ab", " \t\r\n"),
        ("ab", "no label here"),
        ("ab", "__label__ab __label__ab twice"),
        ("ab", "label\x0bcomes\x0clast __label__ab"),
        ("ab", "in __label__ab between x__label__y __LABEL__z"),
        ("Wordless", "__label__Wordless"),
        (None, "  __label__ab\tnon breaking   🛒🛒\r"),
    ]
    for _ in range(300):
        merchant = _random_merchant(rng)
        lines.append(
            (
                merchant,
                f"{_encode_label(merchant or '')} {_random_narrative(rng, merchant) or ''}",
            )
        )
    return [(3 * index - 10, *line) for index, line in enumerate(lines)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    texts = [
        *NARRATIVES_WITHOUT_MERCHANT,
        "never seen before",
        "__label__ab last",
        "QUILLBOOKS.EXAMPLE",
        "ELM ASH",
    ]
    texts += [_random_narrative(rng, _random_merchant(rng)) for _ in range(60)]
    return [
        (request_id, _random_timestamp(rng), text)
        for request_id, text in enumerate(texts)
    ]


def _generate_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for log_id in range(400):
        target = _random_merchant(rng)
        true_label = _encode_label(target or "")
        noisy_labels = [
            _encode_label(rng.choice(FREQUENT_MERCHANTS)),
            None,
            "",
            true_label.lower(),
            true_label * 2,
            target,
        ]
        predicted_label = rng.choice([true_label] * 5 + noisy_labels)
        row = (
            log_id,
            rng.choice(["a", "a", "b", "unlisted"]),
            _random_timestamp(rng),
            target,
            predicted_label,
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    return [*rows, (400, "no targets", START_TIME, None, "__label__ab")]
