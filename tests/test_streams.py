"""Streaming results are independent of micro-batch boundaries and restarts."""

from collections import Counter

import pytest

from tests import odd_rows
from tests.helpers import to_local_path, collect_sorted_rows, write_parquet_file
from tillmark.models.naive_bayes import (
    NaiveBayes,
    compute_label_totals,
    build_model_rows,
)
from tillmark.operators.sampling import sample_fixed
from tillmark.plans import streams
from tillmark.plans.inputs import resolve_model_run, load_training_examples
from tillmark.sources.schemas import get_table_schema
from tillmark.sources.tables import load_payments
from tillmark.streaming import feed, models
from tillmark.streaming.runner import read_file_stream

FEED_TABLE = "card_transactions"


@pytest.fixture
def interrupted(spark, workspace, tmp_path):
    """Run a stream over the edge-case rows, simulating a failure before the first batch commits."""

    def run_with_restart(table, build_job):
        rows = odd_rows.generate_all_tables()[table]
        write_parquet_file(tmp_path / "first.parquet", table, rows[::2])
        job = build_job(
            read_file_stream(spark, str(tmp_path), get_table_schema(table)), workspace
        )
        job.catch_up()
        commits_dir = to_local_path(workspace.path("streams", job.name, "commits"))
        assert (commits_dir / "0").exists()
        for file in commits_dir.iterdir():
            file.unlink()

        write_parquet_file(tmp_path / "second.parquet", table, rows[1::2])
        return build_job(
            read_file_stream(spark, str(tmp_path), get_table_schema(table)), workspace
        ).catch_up()

    return run_with_restart


@pytest.mark.parametrize(
    "table, build, statement",
    [
        (FEED_TABLE, feed.ingest, streams.STREAM_INGEST_TRANSACTIONS_SQL),
        (FEED_TABLE, feed.label, streams.LABEL_TRANSACTIONS_SQL),
        (FEED_TABLE, feed.sample_rates, streams.STREAM_SAMPLE_RATES_SQL),
        (FEED_TABLE, feed.daily_counts, streams.STREAM_DAILY_MERCHANT_COUNTS_SQL),
        (
            "prediction_log",
            models.monitor_accuracy,
            streams.STREAM_ACCURACY_MONITOR_SQL,
        ),
    ],
    ids=["ingest", "label", "sample_rates", "daily_counts", "monitor_accuracy"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    odd_tables, interrupted, table, build, statement
):
    odd_tables.assert_states(statement, interrupted(table, build))


def test_naive_bayes_update_is_idempotent_on_replay(odd_tables, interrupted):
    counts_df = interrupted("training_lines", models.update_naive_bayes)
    model_df = build_model_rows(counts_df, compute_label_totals(counts_df))
    odd_tables.assert_states(streams.STREAM_UPDATE_NAIVE_BAYES_SQL, model_df)


def test_prediction_is_idempotent_on_replay(spark, odd_tables, workspace, interrupted):
    run = resolve_model_run(spark, workspace, "served")
    NaiveBayes.fit(load_training_examples(spark, odd_tables.folder)).save(run)
    predictions_df = interrupted(
        "narrative_requests", lambda df, ws: models.predict(df, ws, run)
    )
    odd_tables.assert_states(streams.STREAM_PREDICT_MERCHANTS_SQL, predictions_df)


@pytest.mark.parametrize("count", [7, 5000])
def test_streaming_sample_matches_batch_sample(spark, odd_tables, interrupted, count):
    actual_df = interrupted(FEED_TABLE, lambda df, ws: feed.fixed_sample(df, ws, count))
    payments_df = load_payments(spark, odd_tables.folder, *actual_df.columns).distinct()
    expected_df = sample_fixed(payments_df, "tr_merchant", "tr_id", count).drop(
        "draw_rank"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_streaming_sample_has_expected_size_after_multiple_batches(
    spark, tables, workspace
):
    source_rows = tables.fetch(
        f"SELECT DISTINCT tr_id, tr_merchant, tr_description FROM {FEED_TABLE} WHERE tr_merchant NOTNULL"
    )
    sample = collect_sorted_rows(
        streams.stream_fixed_sample(spark, tables.folder, workspace)
    )
    assert not Counter(sample) - Counter(source_rows)
    merchant_counts = Counter(row[1] for row in source_rows)
    assert Counter(row[1] for row in sample) == {
        name: min(n, 100) for name, n in merchant_counts.items()
    }
    assert to_local_path(
        workspace.path("streams", "fixed_sample", "commits", "1")
    ).exists()
