"""Audit the raw feed, load it incrementally by month, and merge later corrections into it."""

import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.functions.cleaning import is_blank
from tillmark.functions.dates import to_calendar_day, to_month_start, is_posted_late
from tillmark.operators.joins import UNIQUE, lookup_join
from tillmark.operators.staging import pin, stage
from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.merging import MergingTable, merge_by_max
from tillmark.sources.schemas import PAYMENT_COLUMNS, get_table_schema
from tillmark.sources.tables import create_small_dataframe, drop_null_merchants

CHANGE_KINDS = ("upsert", "delete")


def _build_payment_schema(extra_ddl: str) -> StructType:
    base_schema = get_table_schema("card_transactions", ["tr_id", *PAYMENT_COLUMNS])
    return StructType(base_schema.fields + StructType.fromDDL(extra_ddl).fields)


def audit_feed(feed: DataFrame) -> DataFrame:
    """Count the total, duplicate, incomplete and late rows per posting day."""
    narrative = F.col("tr_description")
    return feed.groupBy(to_calendar_day(F.col("posted_at")).alias("posted_day")).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("tr_id")).alias("repeated_rows"),
        F.count_if(F.isnull("tr_merchant")).alias("no_merchant"),
        F.count_if(is_blank(F.col("tr_merchant"))).alias("blank_merchant"),
        F.count_if(narrative.isNull() | is_blank(narrative)).alias("no_narrative"),
        F.count_if(F.isnull("tr_date")).alias("no_date"),
        F.count_if(F.isnull("tr_amount")).alias("no_amount"),
        F.count_if(is_posted_late(F.col("tr_date"), F.col("posted_at"))).alias(
            "late_rows"
        ),
    )


class MonthlyLoader:
    """Incrementally loads posting months into a table partitioned by purchase month.

    Each purchase month is subpartitioned by posting month, so late-arriving rows are added to an
    old month without rewriting it, and rerunning a load overwrites only its own partitions.
    Duplicate rows share a posting time, so they always fall in the same load. A completed load
    records a checksum of its input, and is rerun only if its month has changed since.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._rows = f"{path}/rows"
        self._finished = f"{path}/finished"
        self._backlogs = f"{path}/backlogs"

    def finished_months(self) -> list[date]:
        """Return the posting months that have been fully loaded."""
        return [
            date.fromisoformat(name)
            for name in files.list_names(self.spark, self._finished)
        ]

    def load_month(self, feed: DataFrame, month: date) -> None:
        """Load the posting month that starts on ``month``, even if it is already loaded."""
        payments = _filter_payments_by_month(feed, [month])
        self._load(payments, month, _compute_month_checksums(payments).get(month, ""))

    def load_pending(
        self, feed: DataFrame, before: date = date.max, arrived: DataFrame | None = None
    ) -> list[date]:
        """Load the months that are incomplete or have changed, and return them.

        If ``arrived`` provides the feed rows added since the last call, only their months are
        read. Rows are staged in a single pass, partitioned by month, so a large backlog does not
        require one feed scan per load.
        """
        months = _list_posting_months(feed if arrived is None else arrived)
        checksums = _compute_month_checksums(
            _filter_payments_by_month(
                feed, (month for month in months if month < before)
            )
        )
        for month in checksums.keys() & self.finished_months():
            if (
                files.read_note(self.spark, f"{self._finished}/{month}")
                == checksums[month]
            ):
                del checksums[month]
        pending = _filter_payments_by_month(feed, checksums)
        staging_dir = files.ManagedFolder(
            self.spark, f"{self._backlogs}/{uuid.uuid4().hex}"
        )

        def load_staged_month(month: date) -> date:
            reader = self.spark.read.schema(pending.drop("posted_month").schema)
            payments = reader.parquet(f"{staging_dir.path}/posted_month={month}")
            self._load(payments, month, checksums[month])
            return month

        try:
            pending.write.partitionBy("posted_month").parquet(
                staging_dir.path, mode="append"
            )
            return run_concurrently(self.spark, load_staged_month, sorted(checksums))
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        """Return the rows of all completed loads, with ``tr_month`` and ``posted_month``."""
        schema = _build_payment_schema("tr_month date, posted_month date")
        loaded_months = self.finished_months()
        if not loaded_months:
            return create_small_dataframe(self.spark, [], schema)
        stored = self.spark.read.schema(schema).parquet(self._rows)
        return stored.filter(F.col("posted_month").isin(loaded_months))

    def _load(self, payments: DataFrame, month: date, checksum: str) -> None:
        """Write a posting month's deduplicated payments, and only then its completion marker."""
        deduplicated = payments.distinct().withColumns(
            {"tr_month": to_month_start(F.col("tr_date")), "posted_month": F.lit(month)}
        )
        writer = deduplicated.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("tr_month", "posted_month").parquet(self._rows)
        files.write_note(self.spark, f"{self._finished}/{month}", checksum)


def is_posted_in(months: Iterable[date]) -> Column:
    """Build a predicate for rows posted in ``months``, using ranges to allow Parquet pushdown."""

    def is_in_month(month: date) -> Column:
        start, end = (
            F.add_months(F.lit(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        return (F.col("posted_at") >= start) & (F.col("posted_at") < end)

    return reduce(or_, map(is_in_month, months), F.lit(False))


def _list_posting_months(feed: DataFrame) -> list[date]:
    return (
        feed.select(to_month_start(F.col("posted_at")))
        .dropna()
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )


def _filter_payments_by_month(feed: DataFrame, months: Iterable[date]) -> DataFrame:
    """Keep the rows posted in ``months`` with a non-null merchant, and add ``posted_month``."""
    posted_month = to_month_start(F.col("posted_at")).alias("posted_month")
    payments = drop_null_merchants(feed).filter(is_posted_in(months))
    return payments.select("tr_id", *PAYMENT_COLUMNS, posted_month)


def _compute_month_checksums(payments: DataFrame) -> dict[date, str]:
    """Return the row count and a checksum of the transaction ids for each posting month."""
    checksum = F.sum(F.xxhash64("tr_id").cast("decimal(38, 0)"))
    fingerprint = F.concat_ws(" ", F.count("*"), checksum)
    months, fingerprints = (
        payments.groupBy("posted_month").agg(fingerprint).toArrow().columns
    )
    return dict(zip(months.to_pylist(), fingerprints.to_pylist()))


def find_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that are neither an upsert nor a delete."""
    change_kind = F.col("change_kind")
    return corrections.filter(change_kind.isNull() | ~change_kind.isin(*CHANGE_KINDS))


class CorrectedTransactions:
    """A merge-on-read table of deduplicated transactions and their corrections.

    Feed rows and the latest correction per transaction are stored separately and combined on read.
    A merge therefore writes only corrections, and both inputs can be replayed or arrive out of
    order: a correction that arrives before its transaction is retained. The table stays readable
    during writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._latest = merge_by_max("tr_id", order=("corrected_at", "correction_id"))
        self._base = MergingTable(
            spark, f"{path}/base", _build_payment_schema("posted_at timestamp_ntz")
        )
        self._corrections = MergingTable(
            spark,
            f"{path}/corrections",
            get_table_schema("transaction_corrections"),
            self._latest,
        )

    def add_feed(self, feed: DataFrame) -> None:
        """Insert the feed's new transactions. Assumes that duplicate rows share a posting time."""
        new_rows = feed.select(*self._base.schema.names).distinct()
        if self._base.version() >= 0:
            existing_rows = self._base.read().filter(
                is_posted_in(_list_posting_months(feed))
            )
            new_rows = new_rows.join(existing_rows, "tr_id", "left_anti")
        self._base.apply(new_rows)

    def merge(self, corrections: DataFrame) -> None:
        """Apply each transaction's latest correction, if it is newer than the stored one."""
        valid_corrections = corrections.filter(F.col("change_kind").isin(*CHANGE_KINDS))
        self._corrections.apply(self._latest(valid_corrections))

    def read(self) -> DataFrame:
        """Return the current transactions that have a non-null merchant, with their ``origin``."""
        base = self._base.read()
        corrections = pin(self._corrections.read())
        corrected_ids = stage(corrections.select("tr_id"))
        unchanged = lookup_join(
            base, corrected_ids, "tr_id", "left_anti", key_counts=UNIQUE
        )
        matched_ids = lookup_join(
            base.select("tr_id"), corrected_ids, "tr_id", key_counts=UNIQUE
        )
        upserted = (
            corrections.filter(F.col("change_kind") == "upsert")
            .join(matched_ids.withColumn("origin", F.lit("updated")), "tr_id", "left")
            .fillna("inserted", "origin")
        )
        columns = ["tr_id", *PAYMENT_COLUMNS, "origin"]
        feed_rows = unchanged.withColumn("origin", F.lit("feed"))
        return drop_null_merchants(
            feed_rows.select(columns).union(upserted.select(columns))
        )
