"""Each pipeline stage processes only the rows retained by the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_prose,
    with_conflicting_columns,
)
from tillmark.llm.jobs import load
from tillmark.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = generate_prose(999, 25)


def _write_tables(spark, data_dir, rows):
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), "score", "size", "spans"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Record the input schema and doc_id counts of each stage."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs[name] = docs.dtypes, Counter(
                row.doc_id for row in docs.collect()
            )
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path, inputs):
    clean = {n: generate_prose(n, 60) for n in range(90)} | {
        90: generate_prose(90, 5000),
        None: generate_prose(91, 60),
    }
    low_quality = {100: None, 101: "", 102: "BUY!! NOW!! " * 40, 103: "spam " * 80}
    duplicates = {200: clean[3], 201: f"{clean[90]} More."}
    contaminated = {300: f"{generate_prose(300, 40)} {BENCHMARK_QUESTION}"}
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (5, clean[5])]
    rows = [(n, text, None, ["a", "b", None][(n or 0) % 3], None) for n, text in texts]
    data_dir = _write_tables(spark, tmp_path, rows)
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()

    assert all(
        dtypes == load(spark, data_dir, "documents").dtypes
        for dtypes, _ in inputs.values()
    )
    ids = {name: id_counts for name, (_, id_counts) in inputs.items()}
    assert ids["near_duplicates"] == Counter([*clean, *duplicates, *contaminated, 5])
    assert ids["decontamination"] == Counter([*clean, *contaminated])
    assert ids["mixing"] == Counter([*clean])
    assert ids["sharding"].keys() < clean.keys() and max(ids["sharding"].values()) > 1
    assert Counter(row.doc_id for row in sharded_rows) == ids["sharding"]
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert all(row.text == clean[row.doc_id] for row in sharded_rows)
    assert all(
        row[name] == name
        for row in sharded_rows
        for name in (*CONFLICTING_COLUMN_NAMES, "score", "spans")
    )


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, _write_tables(spark, tmp_path, []))
    assert shards_df.columns[-2:] == ["shard", "slot"] and shards_df.count() == 0
