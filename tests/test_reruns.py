"""Test that rerunning a job in the same workspace after new input arrives matches a fresh run."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.helpers import (
    InputTables,
    to_local_path,
    get_physical_plan,
    collect_sorted_rows,
    write_parquet_file,
)
from tests.test_statements import JOBS_WITH_SQL
from tillmark.jobs import JOBS
from tillmark.operators.feed import is_posted_in
from tillmark.plans import ingestion, streams
from tillmark.sources.schemas import TABLE_SCHEMAS
from tillmark.sources.tables import load, get_table_path

FEED = "card_transactions"
CORRECTIONS = "transaction_corrections"
LINES = "training_lines"
LATER = datetime(2025, 1, 1)

INCREMENTAL_INPUTS = {
    "stream_ingest_transactions": [FEED],
    "stream_label_transactions": [FEED],
    "stream_sample_rates": [FEED],
    "stream_daily_merchant_counts": [FEED],
    "stream_fixed_sample": [FEED],
    "stream_update_naive_bayes": [LINES],
    "stream_predict_merchants": ["narrative_requests"],
    "stream_accuracy_monitor": ["prediction_log"],
    "ingest_incrementally": [FEED],
    "apply_corrections": [FEED, CORRECTIONS],
}


def _append_parquet_file(folder: Path, table: str, rows: list[tuple]) -> None:
    table_dir = Path(get_table_path(str(folder), table))
    table_dir.mkdir(exist_ok=True)
    write_parquet_file(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def _row_counts_by_file(workspace, folder: str) -> dict[Path, int]:
    paths = to_local_path(workspace.path(folder)).rglob("*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in paths}


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_rerun_matches_fresh_run_as_source_files_are_added(
    spark, workspace, tmp_path, name
):
    rows = odd_rows.generate_all_tables()
    incremental_tables = INCREMENTAL_INPUTS[name]
    for table in TABLE_SCHEMAS.keys() - incremental_tables:
        _append_parquet_file(tmp_path, table, rows[table])
    for shards in ([0], [1], [2, 3]):
        for table in incremental_tables:
            for shard in shards:
                _append_parquet_file(tmp_path, table, rows[table][shard::4])
        result_df = JOBS[name](spark, str(tmp_path), workspace)
        tables = InputTables(str(tmp_path))
        if name in JOBS_WITH_SQL:
            tables.assert_states(JOBS_WITH_SQL[name][1], result_df)
        else:
            assert collect_sorted_rows(result_df) == collect_sorted_rows(
                JOBS[name](spark, tables.folder)
            )


@pytest.mark.parametrize(
    "name", ["stream_label_transactions", "ingest_incrementally", "apply_corrections"]
)
def test_rerun_handles_single_file_feed_with_mid_month_cutoff(
    spark, workspace, tmp_path, name
):
    rows = odd_rows.generate_all_tables()
    for table in TABLE_SCHEMAS:
        write_parquet_file(get_table_path(str(tmp_path), table), table, rows[table])
    job, reference_sql = JOBS_WITH_SQL[name]
    for cutoff in (datetime(2024, 2, 14), LATER):
        posted_rows = [row for row in rows[FEED] if row[-1] < cutoff]
        write_parquet_file(get_table_path(str(tmp_path), FEED), FEED, posted_rows)
        InputTables(str(tmp_path)).assert_states(
            reference_sql, job(spark, str(tmp_path), workspace)
        )


@pytest.mark.parametrize(
    "job, folder, table",
    [
        (streams.stream_sample_rates, "sample_rates", FEED),
        (streams.stream_fixed_sample, "fixed_sample", FEED),
        (streams.stream_update_naive_bayes, "naive_bayes_counts", LINES),
        (ingestion.ingest_incrementally, "transactions_by_month", FEED),
        (ingestion.apply_corrections, "corrected_transactions", CORRECTIONS),
    ],
)
def test_one_new_row_has_minimal_write_amplification(
    spark, workspace, tmp_path, job, folder, table
):
    # Synthetic test data.
    new_row_by_table = {
        FEED: (7777, LATER, "ab", "AB", 1.0, 1, LATER),
        LINES: (7777, "ab", "__label__ab AB"),
        CORRECTIONS: (7777, 9000, LATER, "upsert", LATER, "ab", "AB", 1.0),
    }
    for name, rows in odd_rows.generate_all_tables().items():
        _append_parquet_file(tmp_path, name, rows)
    job(spark, str(tmp_path), workspace)
    before = _row_counts_by_file(workspace, folder)
    _append_parquet_file(tmp_path, table, [new_row_by_table[table]])
    job(spark, str(tmp_path), workspace)
    after = _row_counts_by_file(workspace, folder)
    assert before.items() <= after.items()
    assert 1 <= (Counter(after) - Counter(before)).total() <= 2


def test_posting_month_filter_is_pushed_down(spark, odd_tables):
    feed_df = load(spark, odd_tables.folder, FEED)
    pushed_filters = get_physical_plan(
        feed_df.filter(is_posted_in([date(2024, 2, 1)]))
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(posted_at,2024-02-01" in pushed_filters
        and "LessThan(posted_at" in pushed_filters
    )
