"""Test schema validation, workspaces and table crash recovery. All rows are synthetic."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_local_path, collect_sorted_rows
from tillmark.operators.feed import CorrectedTransactions, MonthlyLoader
from tillmark.plans import corpus, ingestion
from tillmark.session import get_shared_folder
from tillmark.sources import files
from tillmark.sources.merging import (
    MAX_FOLDERS,
    MergingTable,
    merge_by_max,
    merge_by_sum,
)
from tillmark.sources.schemas import SchemaError
from tillmark.sources.tables import (
    ROW_KEY,
    load,
    read_table,
    create_small_dataframe,
    get_table_path,
    write_table,
)
from tillmark.sources.workspace import TemporaryWorkspace, TableConflictError, Workspace

COUNTS_SCHEMA = "part_of string, name string, n bigint"


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def _simulate_crash(*_):
    raise SimulatedCrash


def test_schema_validation_reports_all_errors(spark, odd_tables, tmp_path):
    feed_df = load(spark, odd_tables.folder, "card_transactions")
    invalid_df = feed_df.drop("tr_date").withColumn("tr_amount", F.lit("free"))
    invalid_df.write.parquet(get_table_path(str(tmp_path), "card_transactions"))
    for job in (ingestion.ingest_transactions, ingestion.audit_raw_feed):
        with pytest.raises(
            SchemaError, match="tr_date .* is missing.*tr_amount is string"
        ):
            job(spark, str(tmp_path))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_duplicate_rows_get_unique_stable_keys(spark, tmp_path, fmt):
    write_table(
        spark.range(50, numPartitions=2).select(F.lit(1).alias("n")), str(tmp_path), fmt
    )
    keys_df = read_table(spark, str(tmp_path), fmt=fmt, keyed=True).select(ROW_KEY)
    assert len(set(collect_sorted_rows(keys_df))) == 50
    assert collect_sorted_rows(keys_df.repartition(3)) == collect_sorted_rows(keys_df)


def test_reingestion_overwrites_table(spark, odd_tables, empty_tables, tmp_path):
    workspace = Workspace(spark, "ingested_twice", str(tmp_path / "it's home"))
    ingestion.ingest_transactions(spark, empty_tables.folder, workspace)
    (to_local_path(workspace.path("transactions")) / "part-half.parquet").write_text(
        "left by a stop"
    )
    ingestion.ingest_transactions(spark, odd_tables.folder, workspace)
    assert spark.catalog.currentDatabase() == "ingested_twice"
    odd_tables.assert_states(
        ingestion.INGEST_TRANSACTIONS_SQL, spark.table("transactions")
    )


def test_conflicting_table_definitions_in_shared_namespace_are_rejected(
    spark, odd_tables, empty_tables, tmp_path
):
    first, second = (
        Workspace(spark, "shared_name", str(tmp_path / subdir)) for subdir in "ab"
    )
    row_count = ingestion.ingest_transactions(spark, odd_tables.folder, first).count()
    for job in (ingestion.ingest_transactions, ingestion.query_transactions_table):
        with pytest.raises(
            TableConflictError, match="location .*/a/transactions, not .*/b/"
        ):
            job(spark, empty_tables.folder, second)
    orc_workspace = Workspace(spark, "shared_name", first.home, "orc")
    with pytest.raises(TableConflictError, match="format parquet, not orc"):
        ingestion.ingest_transactions(spark, empty_tables.folder, orc_workspace)
    with pytest.raises(TableConflictError, match="columns"):
        first.save_table(spark.range(1), "transactions")
    assert first.table("transactions").count() == row_count and not second.files_exist()


def test_orc_workspace_reads_parquet_feed(spark, odd_tables):
    registered_df = ingestion.register_raw_feed(
        spark, odd_tables.folder, TemporaryWorkspace(spark, "orc")
    )
    odd_tables.assert_states(ingestion.REGISTER_RAW_FEED_SQL, registered_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_namespace_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Workspace(spark, "a`; DROP DATABASE b", str(tmp_path))


def test_tear_down_preserves_sources_and_other_workspaces(spark, odd_tables, workspace):
    other_workspace = TemporaryWorkspace(spark)
    for ws in (other_workspace, workspace):
        row_count = ingestion.register_raw_feed(spark, odd_tables.folder, ws).count()
    workspace.tear_down()
    workspace.tear_down()
    assert (
        not workspace.namespace_exists() and not to_local_path(workspace.home).exists()
    )
    assert other_workspace.table("raw_transactions").count() == row_count > 0


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job, folder, statement",
    [
        (
            ingestion.audit_raw_feed,
            "no_merchant",
            "SELECT * FROM card_transactions WHERE tr_merchant IS NULL",
        ),
        (
            ingestion.apply_corrections,
            "corrections",
            "SELECT * FROM transaction_corrections "
            "WHERE coalesce(change_kind, '') NOT IN ('upsert', 'delete')",
        ),
        (
            corpus.read_training_text,
            "training_lines",
            "SELECT line_id, line_text, status FROM training_lines "
            f"JOIN ({corpus.READ_TRAINING_TEXT_SQL}) USING (line_id) WHERE status <> 'usable'",
        ),
    ],
    ids=["feed", "corrections", "lines"],
)
def test_rejected_rows_are_quarantined(
    spark, odd_tables, workspace, job, folder, statement
):
    job(spark, odd_tables.folder, workspace)
    odd_tables.assert_states(
        statement, spark.read.parquet(workspace.path("quarantine", folder))
    )


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = MergingTable(
        spark, str(tmp_path), COUNTS_SCHEMA, merge_by_max("name", order=("n",))
    )
    table.apply(
        create_small_dataframe(
            spark, [("a/b", "x", 1), ("c", "y", 2), (None, None, 3)], COUNTS_SCHEMA
        )
    )
    original_files = table.read().inputFiles()
    table.apply(
        create_small_dataframe(spark, [("a/b", "z", 4), (None, None, 5)], COUNTS_SCHEMA)
    )
    expected = [("a/b", "x", 1), ("a/b", "z", 4), ("c", "y", 2), (None, None, 5)]
    assert collect_sorted_rows(table.read()) == expected
    assert set(original_files) < set(table.read().inputFiles())


def test_replaying_a_version_is_idempotent(spark, tmp_path):
    table = MergingTable(
        spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum("part_of", "name")
    )
    for version in (0, 1, 1, 2, 3, 2):
        table.apply(
            create_small_dataframe(spark, [("a", "x", 1)], COUNTS_SCHEMA), version
        )
    assert collect_sorted_rows(table.read()) == [("a", "x", 4)]


def test_writer_compacts_changes_and_deletes_only_its_own_folders(spark, tmp_path):
    previous_writer, table = (
        MergingTable(
            spark, str(tmp_path), COUNTS_SCHEMA, merge_by_sum("part_of", "name")
        )
        for _ in range(2)
    )
    previous_writer.apply(
        spark.range(50_000).selectExpr("'a' part_of", "string(id) name", "1L n")
    )
    for writer in [previous_writer] + [table] * 3 * MAX_FOLDERS:
        writer.apply(create_small_dataframe(spark, [("a", "7", 1)], COUNTS_SCHEMA))
    assert collect_sorted_rows(table.read().filter("n > 1")) == [
        ("a", "7", 2 + 3 * MAX_FOLDERS)
    ]
    names = files.list_names(spark, str(tmp_path))
    assert (
        len(names) - len(table.superseded()) <= MAX_FOLDERS
        and len(names) <= 2 * MAX_FOLDERS
    )
    assert (
        f"{tmp_path}/1-1" in table.superseded()
        and f"{tmp_path}/0-0" not in table.superseded()
    )


def test_interrupted_load_is_retried_without_duplicates(
    spark, odd_tables, workspace, monkeypatch
):
    feed_df = load(spark, odd_tables.folder, "card_transactions")
    loader = MonthlyLoader(spark, workspace.path("transactions_by_month"))
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    loader.load_month(feed_df, march)
    loader.load_month(feed_df, march)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(files, "write_note", _simulate_crash)
        loader.load_month(feed_df, february)
    assert collect_sorted_rows(loader.read().select("posted_month").distinct()) == [
        (march,)
    ]

    assert loader.load_pending(feed_df, before=date(2024, 4, 1)) == [january, february]
    summary_df = ingestion.ingest_incrementally(spark, odd_tables.folder, workspace)
    odd_tables.assert_states(ingestion.INGEST_INCREMENTALLY_SQL, summary_df)
    assert loader.load_pending(feed_df) == []


def test_merges_are_atomic_idempotent_and_order_independent(
    spark, odd_tables, tmp_path, monkeypatch
):
    corrections_df = load(spark, odd_tables.folder, "transaction_corrections")
    table = CorrectedTransactions(spark, str(tmp_path))
    table.add_feed(load(spark, odd_tables.folder, "card_transactions"))
    before = collect_sorted_rows(table.read().drop("tr_amount"))
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(files, "publish", _simulate_crash)
        table.merge(corrections_df)
    assert collect_sorted_rows(table.read().drop("tr_amount")) == before

    reopened_table = CorrectedTransactions(spark, str(tmp_path))
    for predicate in ("correction_id % 2 = 1", "correction_id % 2 = 0", "true"):
        reopened_table.merge(corrections_df.filter(predicate))
    odd_tables.assert_states(ingestion.APPLY_CORRECTIONS_SQL, reopened_table.read())
