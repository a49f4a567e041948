"""Test language identification and its PPM (prediction by partial matching) code lengths."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import external_data_dir
from tests.llm.corpus import by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.language import fit_language_models, identify_language
from tillmark.llm.ngrams import Table, byte_ngrams, count_ngrams
from tillmark.sources.tables import create_small_dataframe

SYLLABLES = {"aa": "ta ne ro mi lu", "bb": "sch ür ein ta ung", "cc": "на ко ми те"}
TRAINING_ROWS = [
    (lang, generate_prose(n, 40, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]


def _reference_code_length(training_texts, text, max_order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""

    def iter_contexts(document):
        padded = b"\xff" * max_order + document.encode()
        for pos in range(max_order, len(padded)):
            yield [
                padded[start:pos] for start in range(pos - max_order, pos + 1)
            ], padded[pos]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for document in training_texts for step in iter_contexts(document)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("depth", [0, 3, 6])
def test_code_lengths_match_reference(spark, depth):
    rows = [*TRAINING_ROWS, (None, "ignored"), ("dd", None), ("dd", "")]
    models = fit_language_models(
        create_small_dataframe(spark, rows, "lang string, text string"), depth
    )
    texts = [generate_prose(9, 12, syllables) for syllables in SYLLABLES.values()] + [
        "q",
        "ta🛒ürна",
    ]
    for text, row in zip(
        texts, by_id(identify_language(create_documents_df(spark, texts), models))
    ):
        bits_by_lang = {
            lang: _reference_code_length(
                [sample for label, sample in TRAINING_ROWS if label == lang],
                text,
                depth,
            )
            for lang in SYLLABLES
        }
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.bits == pytest.approx(bits_by_lang[row.lang_pred], rel=1e-9)
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.bits - bits) for bits in bits_by_lang.values())
        )


def test_handles_ties_and_letterless_texts_and_scores_long_text_in_full(spark):
    rows = [
        *TRAINING_ROWS,
        *((lang.upper(), text) for lang, text in TRAINING_ROWS if lang == "bb"),
    ]
    models = fit_language_models(
        create_small_dataframe(spark, rows, "lang string, text string")
    )
    long_text = (
        generate_prose(1, 2000, SYLLABLES["aa"])
        + generate_prose(2, 1000, SYLLABLES["cc"]) * 200
    )
    predictions = by_id(
        identify_language(
            create_documents_df(spark, [None, "", "1 ²!", "schür", long_text]), models
        )
    )
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "BB", "cc"]
    assert [row.score for row in predictions] == pytest.approx([0, 0, 0, 0.5, 1])


def test_ngram_limit_shortens_contexts_and_preserves_counts(spark):
    texts = [generate_prose(n, 2000, " ".join("abcdefghijklmnop")) for n in range(3)]
    training_df = create_small_dataframe(
        spark, zip("aab", texts), "label string, text string"
    )
    counts = count_ngrams(
        training_df, lambda batch: Table.tally(byte_ngrams(batch, 4)), 4, 2000
    )
    assert sum(len(table.keys) for table in counts.values()) <= 2000
    last_byte_counts = np.bincount(counts["b"].keys & 0xFF, counts["b"].values)
    assert last_byte_counts.tolist() == np.bincount(list(texts[2].encode())).tolist()


def test_identifies_language_of_held_out_documents(spark):
    data_dir = external_data_dir("sf0.01")
    labels_df = jobs.load(spark, data_dir, "documents", "doc_id", "lang")
    predictions = (
        jobs.identify_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert len(predictions) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )
