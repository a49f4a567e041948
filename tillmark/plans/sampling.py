"""Jobs that measure class imbalance and sample, split and export rebalanced data.

Merchants are compared exactly, and duplicate feed rows are counted and sampled independently.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.operators import imbalance, sampling
from tillmark.operators.ranking import with_row_number, with_random_position
from tillmark.operators.splitting import balance_and_split, split_by_class
from tillmark.operators.staging import pin
from tillmark.operators.training_sets import TrainingSet, TrainingSetExporter
from tillmark.plans import sql
from tillmark.plans.inputs import count_merchant_rows
from tillmark.settings import LabeledFolder, SamplingSettings
from tillmark.sources.schemas import PAYMENT_COLUMNS
from tillmark.sources.tables import ROW_KEY, load, load_payments, read_table
from tillmark.sources.workspace import TemporaryWorkspace, Workspace

log = logging.getLogger(__name__)


def merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per merchant, with ``place`` ranking merchants from least to most frequent."""
    return with_row_number(
        count_merchant_rows(spark, data_dir), ["row_count", "tr_merchant"], "place"
    )


MERCHANT_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY row_count, tr_merchant) AS place FROM {sql.MERCHANT_ROW_COUNTS}
"""


def class_imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of class imbalance across merchants."""
    return imbalance.summarize_imbalance(count_merchant_rows(spark, data_dir))


CLASS_IMBALANCE_SUMMARY_SQL = f"""
WITH sizes AS (
    SELECT row_count AS n, row_number() OVER largest_first AS place,
           sum(row_count) OVER largest_first AS covered, sum(row_count) OVER () AS total
    FROM {sql.MERCHANT_ROW_COUNTS} WINDOW largest_first AS (ORDER BY row_count DESC, tr_merchant))
SELECT count(*) AS merchants, coalesce(sum(n), 0)::BIGINT AS total_rows, min(n) AS min_rows,
       median(n) AS median_rows, max(n) AS max_rows, max(n) / sum(n) AS top_share,
       min(place) FILTER (2 * covered >= total) AS merchants_for_half,
       (SELECT sum(abs(a.n - b.n)) FROM sizes a JOIN sizes b ON a.place <= b.place)
           / (count(*) * sum(n)) AS gini
FROM sizes
"""


def sampling_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    sample_sizes: Sequence[int] = (100, 1000, 5000),
    thresholds: Sequence[int] = (1, 10, 100, 1000),
) -> DataFrame:
    """Estimate the merchants and rows kept per sample size and threshold, without sampling."""
    return imbalance.sweep_sampling(
        count_merchant_rows(spark, data_dir), sample_sizes, thresholds
    )


SAMPLING_PARAMETER_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {size} AS sample_size, {threshold} AS count_threshold,
           count(*) FILTER (kept) AS merchants_kept,
           count(*) FILTER (NOT kept) AS merchants_dropped,
           count(*) FILTER (kept AND n > {size}) AS merchants_capped,
           coalesce(sum(n) FILTER (kept), 0)::BIGINT AS rows_covered,
           coalesce(sum(least(n, {size})) FILTER (kept), 0)::BIGINT AS expected_rows
    FROM (SELECT row_count AS n, n >= {threshold} AS kept FROM {sql.MERCHANT_ROW_COUNTS})
    """ for size in (100, 1000, 5000) for threshold in (1, 10, 100, 1000))


def capped_sample_rates(
    spark: SparkSession, data_dir: str, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Compute rates that cap each merchant meeting the count threshold at about the sample size."""
    payments = load_payments(spark, data_dir, "tr_merchant")
    return sampling.compute_capped_rates(payments, "tr_merchant", settings)


CAPPED_SAMPLE_RATES_SQL = f"""
SELECT *, least(1, 5000 / row_count) AS sample_rate FROM {sql.MERCHANT_ROW_COUNTS} WHERE row_count >= 100
"""


def floor_sample_rates(
    spark: SparkSession, data_dir: str, rate: float = 0.1, min_count: int = 100
) -> DataFrame:
    """Assign each merchant ``rate``, raised where it would yield fewer than ``min_count`` rows."""
    payments = load_payments(spark, data_dir, "tr_merchant")
    return sampling.compute_floor_rates(payments, "tr_merchant", rate, min_count)


FLOOR_SAMPLE_RATES_SQL = f"""
SELECT *, row_count < 1000 AS raised,
       if(raised, least(1, 100 / row_count + 0.05), 0.1) AS sample_rate
FROM {sql.MERCHANT_ROW_COUNTS}
"""


def sample_by_given_rates(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample transactions at each merchant's latest valid rate from a manually maintained table.

    Invalid entries are written to ``quarantine/merchant_rates`` with the rejection reason.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    entries = sampling.validate_rate_entries(
        load(spark, data_dir, "merchant_rates"), "tr_merchant"
    )
    quarantine_dir = "quarantine/merchant_rates"
    if invalid_count := workspace.store(
        entries.dropna(subset="problem"), quarantine_dir
    ).count():
        log.warning(
            "%d rate entries are invalid, see %s",
            invalid_count,
            workspace.path(quarantine_dir),
        )
    payments = load_payments(spark, data_dir, "tr_id", "tr_merchant", keyed=True)
    rates = sampling.get_latest_rates(entries, "tr_merchant")
    return sampling.sample_by_rates(payments, rates, "tr_merchant", ROW_KEY, seed).drop(
        ROW_KEY
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Sample transactions, dropping rare merchants and downsampling frequent ones."""
    payments = load_payments(spark, data_dir, "tr_id", *PAYMENT_COLUMNS, keyed=True)
    return sampling.sample_capped(payments, "tr_merchant", ROW_KEY, settings).drop(
        ROW_KEY
    )


def sample_class_distribution(
    spark: SparkSession, data_dir: str, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Count rows per merchant before and after ``balanced_sample``, ranked by sampled rows."""
    payments = load_payments(spark, data_dir, "tr_merchant", keyed=True)
    rates = pin(sampling.compute_capped_rates(payments, "tr_merchant", settings))
    sample = sampling.sample_by_rates(
        payments, rates, "tr_merchant", ROW_KEY, settings.seed
    )
    counts = rates.join(
        sample.groupBy("tr_merchant").count(), "tr_merchant", "left"
    ).select(
        "tr_merchant",
        F.col("row_count").alias("source_rows"),
        F.coalesce("count", F.lit(0)).alias("sampled_rows"),
    )
    return with_row_number(counts, ["sampled_rows", "tr_merchant"], "place")


def sample_fixed_per_merchant(
    spark: SparkSession, data_dir: str, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Sample exactly ``count`` transactions per merchant (all if fewer); null is its own class."""
    feed = load(
        spark, data_dir, "card_transactions", "tr_id", "tr_merchant", keyed=True
    )
    sample = sampling.sample_fixed(feed, "tr_merchant", ROW_KEY, count, seed)
    return sample.select("tr_merchant", "draw_rank", "tr_id")


def shuffle_within_merchants(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign each transaction a random ``position`` among its merchant's rows."""
    payments = load_payments(spark, data_dir, "tr_id", "tr_merchant", keyed=True)
    sort_key = uniform("shuffle", seed, ROW_KEY)
    return with_random_position(payments, "tr_merchant", sort_key).drop(ROW_KEY)


def split_train_validation(
    spark: SparkSession, data_dir: str, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Randomly split all transactions into ``train`` and ``valid``, stratified by merchant."""
    payments = load_payments(spark, data_dir, "tr_id", "tr_merchant", keyed=True)
    return split_by_class(payments, "tr_merchant", ROW_KEY, settings).drop(ROW_KEY)


def prepare_train_validation(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    settings: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Balance and split the feed into ``splits/split=train`` and ``splits/split=valid``.

    One write replaces both folders, so they always come from the same draw.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    payments = load_payments(spark, data_dir, "tr_id", *PAYMENT_COLUMNS, keyed=True)
    splits = balance_and_split(payments, "tr_merchant", ROW_KEY, settings).drop(ROW_KEY)
    return workspace.store(splits, "splits", partition_by=["split"])


def _build_exporter(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    seed: int,
    source: LabeledFolder,
) -> TrainingSetExporter:
    """Build an exporter for ``source``, falling back to the training lines.

    Rows from a stored folder take the training lines' column names, with the row key as ID.
    """
    if source.folder:
        source_df = read_table(spark, source.folder, fmt=source.folder_fmt, keyed=True)
        lines = source_df.select(ROW_KEY, source.class_col, source.text_col)
    else:
        lines = load(
            spark, data_dir, "training_lines", "line_id", "tr_merchant", "line_text"
        )
    return TrainingSetExporter(
        lines.toDF("line_id", "tr_merchant", "line_text"),
        (workspace or TemporaryWorkspace(spark)).path("training_text"),
        class_col="tr_merchant",
        text_col="line_text",
        key="line_id",
        seed=seed,
    )


def _report_export(training_set: TrainingSet) -> DataFrame:
    """Log the export path and return the rows, with the path in the ``written_line`` metadata."""
    log.info("training text published at %s", training_set.path)
    line_col = F.col("written_line").alias(
        "written_line", metadata={"path": training_set.path}
    )
    return training_set.rows.select("line_id", "tr_merchant", line_col)


def export_fixed_training_file(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    count: int = 50,
    seed: int = 0,
    source: LabeledFolder = LabeledFolder(),
) -> DataFrame:
    """Publish up to ``count`` random lines per merchant from ``source`` or the training lines."""
    return _report_export(
        _build_exporter(spark, data_dir, workspace, seed, source).fixed(count)
    )


def export_rate_training_file(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rate: float = 0.25,
    min_count: int = 20,
    seed: int = 0,
    source: LabeledFolder = LabeledFolder(),
) -> DataFrame:
    """Publish a sample of ``source`` or the training lines, raising ``rate`` for rare merchants."""
    return _report_export(
        _build_exporter(spark, data_dir, workspace, seed, source).by_rate(
            rate, min_count
        )
    )
