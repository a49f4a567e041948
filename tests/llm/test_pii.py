"""Test PII pattern matching, CRF tagging and redaction. All personal data is synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.crf import OUTSIDE_TAG, Crf, fit_crf
from tillmark.llm.pii import find_pii, fit_pii_model, redact_pii
from tillmark.llm.pii_patterns import find_pattern_spans
from tillmark.sources.tables import create_small_dataframe

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
CARD_NUMBER = "4111 1111 1111 1111"


def _reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_checksum(match):
        return (
            sum(
                sum(divmod(d * (1 + n % 2), 10))
                for n, d in enumerate(extract_digits(match)[::-1])
            )
            % 10
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and not luhn_checksum(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _generate_labelled_example(seed):
    rng = random.Random(seed)
    kind, keyword, template = rng.choice(
        [
            ("phone", "", "(###) ###-####"),
            ("secret", "pin=", "k#z###q#"),
            ("card", "", "#### #### #### ####"),
            (None, "page ", "###"),
        ]
    )
    prefix = f"{generate_prose(seed, rng.randrange(1, 6), 'tä ne ro')} {keyword}"
    value = re.sub("#", lambda _: str(rng.randrange(10)), template)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
    return f"{prefix}{value} {generate_prose(seed + 1, rng.randrange(4))}", [span]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        *map(_generate_labelled_example, range(300)),
        (None, None),
        ("nothing here", None),
        ("", [None]),
    ]
    return create_small_dataframe(spark, rows, LABELLED_SCHEMA)


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"..@ -+(_a01",
        "255",
        "256.",
        "1.2.",
        "b.c",
        "x@y",
        "00007",
        "+12 345",
        CARD_NUMBER,
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert list(find_pattern_spans(text.encode())) == _reference_spans(text)
    for fragment in (b"7", b"a", b"1 ", b"@a.b ", b"@"):
        assert not list(find_pattern_spans(fragment * 500_000))


@pytest.mark.parametrize("lead_of_outside", [0, 1, 2, 9])
def test_viterbi_matches_exhaustive_search(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    model = Crf(
        rng.normal(size=(30, 3)) + [lead_of_outside, 0, 0], rng.normal(size=(3, 3))
    )
    offsets = np.cumsum([0, *rng.integers(7, size=60)])
    features = rng.integers(30, size=(2, offsets[-1]))
    scores = model.token_scores(features)
    tags = model.decode(features, offsets)
    for start, end in pairwise(offsets):

        def score_path(path):
            transition_score = sum(
                model.transitions[pair] for pair in pairwise([OUTSIDE_TAG, *path])
            )
            return transition_score + sum(
                scores[start + i, tag] for i, tag in enumerate(path)
            )

        assert tuple(tags[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_crf_training_recovers_tag_sequence_frequencies():
    tag_sequences = [(0, 0)] * 4 + [(0, 1)] * 1 + [(1, 0)] * 2 + [(1, 1)] * 3
    features = np.tile([[0, 1]], 10)
    offsets = np.arange(0, 21, 2)
    model = fit_crf(
        features,
        np.ravel(tag_sequences),
        offsets,
        2,
        np.ones((2, 2), bool),
        penalty=1e-5,
    )
    initial_scores = model.emissions[0] + model.transitions[OUTSIDE_TAG]
    potentials = np.exp(
        initial_scores[:, None] + model.transitions + model.emissions[1]
    )
    assert np.allclose(
        potentials / potentials.sum(), [[0.4, 0.1], [0.2, 0.3]], atol=0.005
    )


def test_tagger_detects_unseen_values_not_covered_by_patterns(spark, labelled):
    held_out = [
        row
        for row in map(_generate_labelled_example, range(1000, 1100))
        if row[1][0]["kind"] != "card"
    ]
    actual = by_id(
        find_pii(
            create_documents_df(spark, (text for text, _ in held_out)),
            fit_pii_model(labelled),
        )
    )
    expected = [
        [(*span.values(), False) for span in spans if span["kind"]]
        for _, spans in held_out
    ]
    assert [list(map(tuple, row.spans)) for row in actual] == expected


def test_redaction_handles_long_texts_edge_cases_and_overlapping_spans(spark, labelled):
    long_text = generate_prose(5, 20_000)
    cases = {
        None: None,
        f"{long_text} é🛒 ta@ne.example": f"{long_text} é🛒 [EMAIL]",
        f"pay {CARD_NUMBER} not {CARD_NUMBER[:-1]}2": f"pay [CARD] not {CARD_NUMBER[:-1]}2",
        "to 10.0.0.1@ne.example\nor (555) 010-0199": "to [EMAIL]\nor [PHONE]",
    }
    redacted_df = redact_pii(create_documents_df(spark, cases), fit_pii_model(labelled))
    assert [row.text for row in by_id(redacted_df)] == list(cases.values())


def test_report_counts_and_hashes_only_pattern_spans(spark, labelled, tmp_path):
    texts = [None, "🛒 10.0.0.1@ne.example ne pin=k1z234q5 ro"]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "email:2:21,ip:2:10"
    assert list(
        map(tuple, by_id(jobs.report_personal_data(spark, str(tmp_path), labelled)))
    ) == [
        (0, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},secret:29:37",
            1,
        ),
    ]


def test_fit_rejects_training_data_exceeding_max_bytes(labelled):
    with pytest.raises(ValueError, match="sample it down"):
        fit_pii_model(labelled, max_bytes=1000)
