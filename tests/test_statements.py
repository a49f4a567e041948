"""Test that every job with a reference SQL query returns exactly that query's result."""

import inspect

import pytest

from tests.helpers import limits
from tillmark.jobs import JOBS

JOBS_WITH_SQL = {
    name: (job, statement)
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Jobs without reference SQL that return a fixed number of rows.
REPORT_ROW_COUNTS = {
    "evaluate_classifier": 1,
    "compare_classifiers": 3,
    "learning_curve": 4,
    "tune_classifier": 6,
    "train_ngram_softmax": 6,
    "approx_ngram_cardinality": 5,
}

# Jobs whose plan changes when tables are too large to broadcast or groups too large to sort.
SIZE_DEPENDENT_JOBS = (
    "apply_corrections",
    "decode_predicted_labels",
    "merchant_counts",
    "class_imbalance_summary",
    "word_vocabulary",
    "prune_rare_words_and_labels",
    "top_words_per_label",
    "predict_naive_bayes",
    "accuracy_summary",
    "find_brand_mentions",
    "match_listed_merchants",
    "merchant_edges",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, tables, name):
    job, reference_sql = JOBS_WITH_SQL[name]
    tables.assert_states(reference_sql, job(spark, tables.folder))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_empty_input(spark, empty_tables, name):
    job, reference_sql = JOBS_WITH_SQL[name]
    empty_tables.assert_states(reference_sql, job(spark, empty_tables.folder))


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_input(spark, empty_tables, name):
    assert len(
        JOBS[name](spark, empty_tables.folder).collect()
    ) == REPORT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_plan_matches_reference_sql(spark, odd_tables, name):
    job, reference_sql = JOBS_WITH_SQL[name]
    with limits(spark, broadcast_bytes=0, slice_rows=20):
        odd_tables.assert_states(reference_sql, job(spark, odd_tables.folder))
