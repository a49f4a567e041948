"""Test FM-index search and decontamination against a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    InputTables,
    limits,
    to_local_path,
    get_physical_plan,
    external_data_dir,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tillmark.llm.fm_index import FmIndex
from tillmark.session import get_shared_folder
from tillmark.sources.tables import create_small_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"


def _tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def _reference_contamination(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for words in map(_tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield len(words), len(matched_positions), sorted(map(str, matched_ids))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 5]), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), max_size=8),
    st.integers(1, 40),
)
def test_fm_index_finds_all_occurrences(text, patterns, sample_interval):
    index = FmIndex(np.array([*text, 0], np.uint8), 5, sample_interval)
    padded = np.array(
        [[0] * (4 - len(pattern)) + pattern for pattern in patterns], np.uint8
    )
    assert sorted(zip(*index.find(padded.reshape(-1, 4)))) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 26, 0], ids=["one block", "several blocks"]
)
def test_overlapping_ngrams_in_edge_case_texts_match_reference(spark, broadcast_bytes):
    rng = random.Random(3)

    def generate_text(num_words):
        return "".join(
            rng.choice("abAé") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [(n % 70, generate_text(rng.choice([4, 7, 10, 11, 25]))) for n in range(80)]
    items += [
        (None, "12"),
        (90, None),
        (91, "?!"),
        (100, items[0][1]),
        (101, "x " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n) for n in range(120)),
        "x " * 600_000 + items[3][1],
    ]
    with limits(spark, broadcast_bytes, slice_rows=1000):
        result_df = find_contamination(
            create_documents_df(spark, texts),
            create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        )
        rows = by_id(result_df)
    assert [row[2:5] for row in rows] == list(_reference_contamination(texts, items))
    for row in rows:
        span_tokens = [_tokenize(row.text[span.start : span.end]) for span in row.spans]
        assert span_tokens == [
            _tokenize(row.text)[span.first_word : span.end_word] for span in row.spans
        ]
        assert sum(map(len, span_tokens)) == row.n_hit


def test_multi_block_benchmark_materializes_matches_but_not_corpus(spark):
    items = [(n, generate_prose(100 + n, 200)) for n in range(4)]
    texts = [generate_prose(n, 5000) for n in range(20)] + [
        f"{items[3][1]} {items[0][1]} {items[2][1]}"
    ] * 2
    shared_dir = to_local_path(get_shared_folder(spark))
    existing_files = set(shared_dir.rglob("part-*"))
    with limits(spark, broadcast_bytes=1 << 14, slice_rows=1000):
        rows = by_id(
            find_contamination(
                create_documents_df(spark, texts),
                create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
            )
        )
    assert [row[2:5] for row in rows] == list(
        _reference_contamination(texts, items)
    ) and len(rows[-1].spans) == 1
    bytes_written = sum(
        part_file.stat().st_size
        for part_file in set(shared_dir.rglob("part-*")) - existing_files
    )
    assert bytes_written < sum(map(len, texts)) / 10


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    question = generate_prose(1, 14)
    halves = [" ".join(question.split()[part]) for part in (slice(7), slice(7, None))]
    docs = create_documents_df(
        spark, [*halves, None, f"Ünï 🛒 {question.upper()} end", question[:-1]]
    )
    docs = docs.coalesce(1)
    benchmark_df = create_small_dataframe(spark, [(1, question)], BENCHMARK_SCHEMA)
    cleaned_df = cut_contamination(docs, benchmark_df)
    assert [row.text for row in by_id(cleaned_df)] == [
        *halves,
        None,
        "Ünï 🛒 . end",
        "",
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df)) == list(
        enumerate([*halves, None])
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 5
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_report_matches_reference_on_external_dataset(spark):
    data_dir = external_data_dir("sf0.01")
    texts = [row.text for row in by_id(jobs.load(spark, data_dir, "documents"))]
    expected = [
        (
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for num_words, num_matched, item_ids in _reference_contamination(
            texts, jobs.load(spark, data_dir, "benchmark").collect()
        )
    ]
    assert [
        row[1:6] for row in by_id(jobs.report_contamination(spark, data_dir))
    ] == expected
    assert any(row[-1] for row in expected)


def test_report_matches_reference_sql(spark, tmp_path):
    question = generate_prose(1, 14)
    texts = [*EDGE_CASE_TEXTS, f"Ünï 🛒 {question.upper()} 12 and {question}"]
    items = [(10, question), (9, "12"), (None, "X"), (2, None), (3, "?!")]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(spark, items, BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for data_dir in (str(tmp_path), external_data_dir("sf0.01")):
        tables = InputTables(data_dir, ["documents", "benchmark"])
        report_df = jobs.report_contamination(spark, data_dir)
        tables.assert_states(jobs.REPORT_CONTAMINATION_SQL, report_df)
