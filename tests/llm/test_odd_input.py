"""Test operators on nulls, empty and long texts, duplicates, column conflicts and empty tables.

Also check that results are unchanged when tasks fail and are retried.
"""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tillmark.llm import (
    decontamination,
    language,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from tillmark.llm.cap_filters import CapFilters
from tillmark.llm.embedding_dedup import cluster_by_embedding
from tillmark.llm.sharding import assign_shards
from tillmark.llm.token_counts import PieceAutomaton, count_tokens
from tillmark.sources.tables import create_small_dataframe

INPUT_SCHEMA = (
    f"{DOCS_SCHEMA}, lang string, source string, toxic int, embedding array<float>"
)


def _create_benchmark_df(docs):
    return create_small_dataframe(
        docs.sparkSession, [(1, "12"), (None, None)], "item_id int, text string"
    )


def _fit_pii_tagger(docs):
    spans = F.lit(None).cast("array<struct<kind: string, start: int, end: int>>")
    labelled_df = docs.filter(F.length("text") < 100).select(
        "text", spans.alias("spans")
    )
    return pii.fit_pii_model(labelled_df)


OPERATORS = {
    "quality": lambda docs: quality.score_quality(
        docs, quality.fit_quality_model(docs)
    ),
    "language": lambda docs: language.identify_language(
        docs, language.fit_language_models(docs)
    ),
    "tokens": lambda docs: count_tokens(docs, PieceAutomaton([b"x", b"ta"], [b"ne"])),
    "simhash": simhash.drop_near_duplicates,
    "contamination": lambda docs: decontamination.find_contamination(
        docs, _create_benchmark_df(docs)
    ),
    "cutting": lambda docs: decontamination.cut_contamination(
        docs, _create_benchmark_df(docs)
    ),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs)
    ),
    "embeddings": lambda docs: cluster_by_embedding(
        docs, 0.9, CapFilters(words=32), id_col="doc_id"
    ),
    "pii": lambda docs: pii.find_pii(docs, _fit_pii_tagger(docs)),
    "redaction": lambda docs: pii.redact_pii(docs, _fit_pii_tagger(docs)),
    "sharding": lambda docs: assign_shards(docs, 3),
    "mixing": lambda docs: mixing.plan_mix(docs, [1, 2]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, name):
    rows = [
        (
            n,
            text,
            ["aa", "bb", None][n % 3],
            ["s", None][n % 2],
            [0, 1, None][n % 3],
            [n % 3, 1.0],
        )
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(0, 30), generate_prose(1, 20_000)]
        )
    ]
    docs = create_small_dataframe(
        spark, [*rows, rows[4], *[(None,) * 6] * 2], INPUT_SCHEMA
    )
    baseline_df = OPERATORS[name](docs)

    output_columns = [
        column.upper() for column in baseline_df.columns if column not in docs.columns
    ]
    result_with_conflicts = OPERATORS[name](
        with_conflicting_columns(docs, *output_columns)
    ).toArrow()
    assert all(
        set(result_with_conflicts[column].to_pylist()) == {column}
        for column in CONFLICTING_COLUMN_NAMES
    )
    actual = result_with_conflicts.drop_columns(CONFLICTING_COLUMN_NAMES).to_pylist()
    assert sorted(actual, key=repr) == sorted(
        baseline_df.toArrow().to_pylist(), key=repr
    )

    empty_df = OPERATORS[name](create_small_dataframe(spark, [], INPUT_SCHEMA))
    assert empty_df.dtypes == baseline_df.dtypes and collect_sorted_rows(empty_df) == []


@pytest.mark.parametrize(
    "name", ["language", "simhash", "embeddings", "sharding", "mixing"]
)
def test_task_retries_do_not_double_count_rows(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is made to fail")

    rows = [
        (
            n,
            generate_prose(n % 25, 30),
            "ab"[n % 2],
            "stu"[n % 3],
            0,
            [float(n % 7), 1.0],
        )
        for n in range(40)
    ]
    docs = create_small_dataframe(spark, rows, INPUT_SCHEMA).coalesce(2)
    retried_df = OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema))
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(OPERATORS[name](docs))
