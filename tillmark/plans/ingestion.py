"""Jobs that ingest, audit and correct the raw card feed in a workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.feed import (
    CorrectedTransactions,
    MonthlyLoader,
    audit_feed,
    find_invalid_corrections,
)
from tillmark.plans import sql
from tillmark.sources.arrivals import unseen_rows
from tillmark.sources.schemas import PAYMENT_COLUMNS, get_table_schema
from tillmark.sources.tables import (
    load,
    load_payments,
    create_small_dataframe,
    get_table_path,
    write_table,
)
from tillmark.sources.workspace import TemporaryWorkspace, Workspace


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed unchanged after validating its column names and types."""
    return load(spark, data_dir, "card_transactions")


SCAN_TRANSACTIONS_SQL = "SELECT * FROM card_transactions"


def register_raw_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Register the raw feed in place as the external table ``raw_transactions`` and return it."""
    workspace = workspace or TemporaryWorkspace(spark)
    schema = scan_transactions(spark, data_dir).schema
    path = get_table_path(data_dir, "card_transactions")
    return workspace.register("raw_transactions", schema, path, fmt="parquet")


REGISTER_RAW_FEED_SQL = SCAN_TRANSACTIONS_SQL


def copy_payments(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    fmt: str = "orc",
) -> DataFrame:
    """Write the feed's four payment columns as ``fmt`` in overwrite mode and read them back."""
    workspace = workspace or TemporaryWorkspace(spark)
    payments = load(spark, data_dir, "card_transactions", *PAYMENT_COLUMNS)
    return write_table(payments, workspace.path(f"payments_{fmt}"), fmt)


COPY_PAYMENTS_SQL = (
    "SELECT tr_date, tr_merchant, tr_description, tr_amount FROM card_transactions"
)


def ingest_transactions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite the ``transactions`` table with the feed's payments that have a non-null merchant.

    Values are unchanged and duplicate rows are preserved.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    return workspace.save_table(
        load_payments(spark, data_dir, *PAYMENT_COLUMNS), "transactions"
    )


INGEST_TRANSACTIONS_SQL = f"""
SELECT tr_date, tr_merchant, tr_description, tr_amount FROM {sql.PAYMENTS}
"""


def query_transactions_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Query date, narrative and amount from ``transactions`` in SQL, ingesting it if missing."""
    workspace = workspace or TemporaryWorkspace(spark)
    workspace.check_table(
        "transactions", get_table_schema("card_transactions", PAYMENT_COLUMNS)
    )
    if not workspace.table_exists("transactions"):
        ingest_transactions(spark, data_dir, workspace)
    table_name = workspace.table_name("transactions")
    return spark.sql(f"SELECT tr_date, tr_description, tr_amount FROM {table_name}")


QUERY_TRANSACTIONS_TABLE_SQL = (
    f"SELECT tr_date, tr_description, tr_amount FROM {sql.PAYMENTS}"
)


def tear_down_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, tear down and rebuild a temporary workspace, reporting its state after each stage."""
    workspace = TemporaryWorkspace(spark)

    def capture_state(stage: str) -> tuple:
        has_table = workspace.table_exists("transactions")
        row_count = workspace.table("transactions").count() if has_table else 0
        return (
            stage,
            workspace.namespace_exists(),
            has_table,
            workspace.files_exist(),
            row_count,
        )

    ingest_transactions(spark, data_dir, workspace)
    built_state = capture_state("built")
    workspace.tear_down()
    dropped_state = capture_state("dropped")
    ingest_transactions(spark, data_dir, workspace)
    return create_small_dataframe(
        spark,
        [built_state, dropped_state, capture_state("rebuilt")],
        "stage string, namespace_exists boolean, table_exists boolean, files_exist boolean, "
        "row_count bigint",
    )


TEAR_DOWN_WORKSPACE_SQL = f"""
SELECT stage, present AS namespace_exists, present AS table_exists, present AS files_exist,
       if(present, (SELECT count(*) FROM {sql.PAYMENTS}), 0) AS row_count
FROM (VALUES ('built', true), ('dropped', false), ('rebuilt', true)) AS stages(stage, present)
"""


def audit_raw_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count data quality issues per posting day and quarantine the rows ingestion would drop."""
    workspace = workspace or TemporaryWorkspace(spark)
    feed = load(spark, data_dir, "card_transactions")
    workspace.store(
        feed.filter(F.col("tr_merchant").isNull()), "quarantine/no_merchant"
    )
    return audit_feed(feed)


AUDIT_RAW_FEED_SQL = f"""
SELECT posted_at::DATE AS posted_day, count(*) AS row_count,
       count(*) - count(DISTINCT tr_id) AS repeated_rows,
       count(*) FILTER (tr_merchant IS NULL) AS no_merchant,
       count(tr_merchant) FILTER (len({sql.tokens("tr_merchant")}) = 0) AS blank_merchant,
       count(*) FILTER (len({sql.tokens("tr_description")}) = 0) AS no_narrative,
       count(*) FILTER (tr_date IS NULL) AS no_date,
       count(*) FILTER (tr_amount IS NULL) AS no_amount,
       count(*) FILTER (posted_at > tr_date + INTERVAL 24 HOUR) AS late_rows
FROM card_transactions GROUP BY ALL
"""


def ingest_incrementally(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load each posting month with new rows and summarise the stored table by purchase month.

    ``late_rows`` counts the transactions posted in a later month than their purchase month.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    loader = MonthlyLoader(spark, workspace.path("transactions_by_month"))
    with unseen_rows(
        workspace, "transactions_by_month", data_dir, "card_transactions"
    ) as new_rows:
        if new_rows is not None:
            loader.load_pending(
                load(spark, data_dir, "card_transactions"), arrived=new_rows
            )
    return (
        loader.read()
        .groupBy("tr_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tr_merchant").alias("merchants"),
            F.count_if(F.col("posted_month") > F.col("tr_month")).alias("late_rows"),
        )
    )


INGEST_INCREMENTALLY_SQL = f"""
SELECT {sql.month_start("tr_date")} AS tr_month, count(*) AS row_count,
       count(DISTINCT tr_merchant) AS merchants,
       count(*) FILTER ({sql.month_start("posted_at")} > {sql.month_start("tr_date")}) AS late_rows
FROM (SELECT DISTINCT * FROM {sql.PAYMENTS}) GROUP BY 1
"""


def apply_corrections(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store the feed, merge in the corrections, and quarantine those with an unknown change kind.

    ``origin`` marks each transaction as ``feed`` (unchanged), ``updated`` or ``inserted``. A rerun
    on the same workspace processes the files that have arrived since the previous run.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    corrections = load(spark, data_dir, "transaction_corrections")
    workspace.store(find_invalid_corrections(corrections), "quarantine/corrections")
    table = CorrectedTransactions(spark, workspace.path("corrected_transactions"))
    handlers = {
        "card_transactions": table.add_feed,
        "transaction_corrections": table.merge,
    }
    for source, handler in handlers.items():
        with unseen_rows(
            workspace, "corrected_transactions", data_dir, source
        ) as new_rows:
            if new_rows is not None:
                handler(new_rows)
    return table.read()


APPLY_CORRECTIONS_SQL = f"""
WITH latest AS (
    SELECT * FROM transaction_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY tr_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
SELECT DISTINCT tr_id, tr_date, tr_merchant, tr_description, tr_amount, 'feed' AS origin
FROM {sql.PAYMENTS} WHERE tr_id NOT IN (SELECT tr_id FROM latest)
UNION ALL
SELECT tr_id, tr_date, tr_merchant, tr_description, tr_amount,
       if(tr_id IN (SELECT tr_id FROM card_transactions), 'updated', 'inserted')
FROM latest WHERE change_kind = 'upsert' AND tr_merchant IS NOT NULL
"""
