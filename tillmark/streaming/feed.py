"""Streaming jobs for the card feed. Each takes a streaming DataFrame of raw transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import to_calendar_day, is_posted_late
from tillmark.functions.draws import uniform
from tillmark.operators.joins import lookup_join
from tillmark.operators.labeling import with_labeled_line
from tillmark.operators.ranking import MAX_PUSHDOWN_LIMIT, top_n_per_group
from tillmark.operators.sampling import capped_rate, count_rows_by_class, sample_fixed
from tillmark.settings import SamplingSettings
from tillmark.sources.merging import MergingTable, merge_by_max, merge_by_sum
from tillmark.sources.schemas import PAYMENT_COLUMNS
from tillmark.sources.tables import drop_null_merchants
from tillmark.sources.workspace import Workspace
from tillmark.streaming.runner import StreamJob, deduplicate_stream


def _append_to_table(df: DataFrame, workspace: Workspace, name: str) -> StreamJob:
    """Append via Spark's file sink, whose metadata log tells readers which files are committed."""
    writer = df.writeStream.format(workspace.fmt).option("path", workspace.path(name))
    return StreamJob(
        workspace, name, writer, lambda: workspace.register(name, df.schema)
    )


def ingest(feed: DataFrame, workspace: Workspace) -> StreamJob:
    """Append deduplicated transactions with a non-null merchant to ``live_transactions``."""
    payments_df = drop_null_merchants(feed).select("tr_id", *PAYMENT_COLUMNS)
    return _append_to_table(
        deduplicate_stream(payments_df, "tr_id"), workspace, "live_transactions"
    )


def label(feed: DataFrame, workspace: Workspace) -> StreamJob:
    """Clean and label incoming rows and append them to ``live_labeled_transactions``."""
    payments_df = drop_null_merchants(feed).select("tr_id", *PAYMENT_COLUMNS)
    return _append_to_table(
        with_labeled_line(payments_df), workspace, "live_labeled_transactions"
    )


def sample_rates(
    feed: DataFrame,
    workspace: Workspace,
    settings: SamplingSettings = SamplingSettings(),
) -> StreamJob:
    """Maintain each merchant's running count and capped sample rate (0 below the threshold)."""
    row_count = F.col("row_count")
    capped = capped_rate(row_count, settings.sample_size)
    rate = F.when(row_count >= settings.count_threshold, capped).otherwise(0.0)
    rates_df = count_rows_by_class(drop_null_merchants(feed), "tr_merchant").withColumn(
        "sample_rate", rate
    )
    keep_latest = merge_by_max("tr_merchant", order=("row_count",))
    table = MergingTable(
        workspace.spark, workspace.path("sample_rates"), rates_df.schema, keep_latest
    )
    writer = rates_df.writeStream.outputMode("update").foreachBatch(table.apply)
    return StreamJob(workspace, "sample_rates", writer, table.read)


def daily_counts(feed: DataFrame, workspace: Workspace) -> StreamJob:
    """Count transactions per purchase day and merchant. A late row updates only its own day."""
    valid_df = feed.select("tr_id", "tr_merchant", "tr_date", "posted_at").dropna()
    table = MergingTable(
        workspace.spark,
        workspace.path("daily_counts"),
        "tr_day date, tr_merchant string, row_count bigint, late_rows bigint",
        merge_by_sum("tr_day", "tr_merchant"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        purchased_at = F.col("tr_date")
        counts_df = batch_df.groupBy(
            to_calendar_day(purchased_at).alias("tr_day"), "tr_merchant"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(is_posted_late(purchased_at, F.col("posted_at"))).alias(
                "late_rows"
            ),
        )
        table.apply(counts_df, batch_id)

    writer = deduplicate_stream(valid_df, "tr_id").writeStream.foreachBatch(
        update_counts
    )
    return StreamJob(workspace, "daily_counts", writer, table.read)


def fixed_sample(
    feed: DataFrame, workspace: Workspace, sample_size: int, seed: int = 0
) -> StreamJob:
    """Maintain a random sample of ``sample_size`` transactions per merchant across all batches.

    Uses bottom-k sampling on the hashed transaction ID, so the result is independent of arrival
    order and duplicates, and the sample itself is the only state. Each batch writes only the rows
    that enter the sample; the rest are filtered out before any shuffle.
    """
    payments_df = drop_null_merchants(feed).select(
        "tr_id", "tr_merchant", "tr_description"
    )
    id_hash = uniform("fixed", seed, "tr_id")

    def select_bottom_k(df: DataFrame) -> DataFrame:
        if sample_size <= MAX_PUSHDOWN_LIMIT:
            return top_n_per_group(
                df.distinct(), ["tr_merchant"], [id_hash, "tr_id"], sample_size
            )
        return sample_fixed(df.distinct(), "tr_merchant", "tr_id", sample_size, seed)

    table = MergingTable(
        workspace.spark,
        workspace.path("fixed_sample"),
        payments_df.schema,
        select_bottom_k,
    )

    def update_sample(batch_df: DataFrame, batch_id: int) -> None:
        merchants_df = batch_df.select("tr_merchant").distinct()
        existing_df = lookup_join(
            table.changes(), merchants_df, "tr_merchant", "left_semi"
        )
        cutoffs_df = (
            select_bottom_k(existing_df.select("tr_merchant", "tr_id"))
            .groupBy("tr_merchant")
            .agg(F.when(F.count("*") == sample_size, F.max(id_hash)).alias("cut_off"))
        )
        incoming_df = lookup_join(batch_df, cutoffs_df, "tr_merchant", "left")
        candidates_df = incoming_df.filter(
            id_hash < F.coalesce("cut_off", F.lit(1.0))
        ).drop("cut_off")
        table.apply(select_bottom_k(candidates_df), batch_id)

    writer = payments_df.writeStream.foreachBatch(update_sample)
    return StreamJob(workspace, "fixed_sample", writer, table.read)
