"""Balance classes by stratified sampling. Rates are joined, never collected to the driver.

Every sampler takes ``key``, a unique row identifier column (see ``sources.tables.read_table``).
Samples are deterministic for the same keys and seed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import top_n_per_group, with_random_position
from tillmark.settings import SamplingSettings

# Added to a raised rate so that sampling variance rarely leaves a class below its minimum.
FLOOR_MARGIN = 0.05


def count_rows_by_class(df: DataFrame, class_col: str) -> DataFrame:
    """Return the ``row_count`` of each class."""
    return df.groupBy(class_col).agg(F.count("*").alias("row_count"))


def find_frequent_classes(df: DataFrame, class_col: str, threshold: int) -> DataFrame:
    """Return the row counts of classes with at least ``threshold`` rows."""
    return count_rows_by_class(df, class_col).filter(F.col("row_count") >= threshold)


def capped_rate(row_count: Column, sample_size: int) -> Column:
    """Return the rate that downsamples a class to about ``sample_size`` rows."""
    return F.least(F.lit(1.0), sample_size / row_count)


def compute_capped_rates(
    df: DataFrame, class_col: str, settings: SamplingSettings
) -> DataFrame:
    """Return ``row_count`` and capped ``sample_rate`` for classes that meet the count threshold."""
    return find_frequent_classes(df, class_col, settings.count_threshold).withColumn(
        "sample_rate", capped_rate(F.col("row_count"), settings.sample_size)
    )


def compute_floor_rates(
    df: DataFrame, class_col: str, rate: float, min_count: int
) -> DataFrame:
    """Assign ``rate`` to each class, ``raised`` where it would yield fewer than ``min_count`` rows."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate!r}")
    row_count = F.col("row_count")
    is_below_min = row_count * float(rate) < min_count
    raised_rate = F.least(F.lit(1.0), min_count / row_count + FLOOR_MARGIN)
    return count_rows_by_class(df, class_col).withColumns(
        {
            "raised": is_below_min,
            "sample_rate": F.when(is_below_min, raised_rate).otherwise(float(rate)),
        }
    )


def validate_rate_entries(entries: DataFrame, class_col: str) -> DataFrame:
    """Validate manually maintained rates, adding the error as ``problem`` (null if valid)."""
    rate = F.col("sample_rate")
    validation_error = (
        F.when(F.col(class_col).isNull(), "no class")
        .when(rate.isNull() | F.isnan(rate), "no rate")
        .when(~rate.between(0, 1), "rate out of range")
    )
    return entries.withColumn("problem", validation_error)


def get_latest_rates(checked_entries: DataFrame, class_col: str) -> DataFrame:
    """Return each class's ``sample_rate`` from its valid entry with the highest ``entry_id``."""
    valid_entries = checked_entries.filter(F.col("problem").isNull())
    latest_entries = top_n_per_group(
        valid_entries, [class_col], [F.desc("entry_id")], 1
    )
    return latest_entries.select(class_col, "sample_rate")


def sample_by_rates(
    df: DataFrame, rates: DataFrame, class_col: str, key: str, seed: int = 0
) -> DataFrame:
    """Sample each class at its ``sample_rate``, which is added as a column.

    Classes without a rate, including the null class, are dropped. If ``rates`` has a ``row_count``
    column, a large join uses it instead of scanning for skewed keys.
    """
    count_cols = (
        [F.col("row_count").alias("_class_rows")]
        if "row_count" in rates.columns
        else []
    )
    rate_lookup = rates.select(class_col, "sample_rate", *count_cols)
    class_counts = F.col("_class_rows") if count_cols else None
    rows_with_rate = lookup_join(
        df, rate_lookup, class_col, key_counts=class_counts
    ).drop("_class_rows")
    return rows_with_rate.filter(uniform("sample", seed, key) < F.col("sample_rate"))


def sample_capped(
    df: DataFrame,
    class_col: str,
    key: str,
    settings: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Drop rare classes and downsample frequent ones to about the configured sample size."""
    rates = compute_capped_rates(df, class_col, settings)
    return sample_by_rates(df, rates, class_col, key, settings.seed).drop("sample_rate")


def sample_with_floor(
    df: DataFrame, class_col: str, key: str, rate: float, min_count: int, seed: int = 0
) -> DataFrame:
    """Sample at ``rate``, with a floor of about ``min_count`` rows per class where available."""
    rates = compute_floor_rates(df, class_col, rate, min_count)
    return sample_by_rates(df, rates, class_col, key, seed).drop("sample_rate")


def sample_fixed(
    df: DataFrame, class_col: str, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per class, or all rows of a smaller class.

    Null is treated as a class. ``draw_rank`` is the 1-based rank within a class, and a smaller
    sample is a prefix of a larger one. The rows with the lowest random values are selected, so
    resampling a previous sample together with new rows is equivalent to sampling the full data.

    To avoid sorting whole classes, a first pass counts the random values below 1, 1/2, 1/4 and so
    on. This gives the lowest threshold that still covers ``sample_size`` rows. Only the rows below
    it, at most about twice the sample size, are shuffled.
    """
    random_value = uniform("fixed", seed, key)
    log2_bucket = F.coalesce(F.floor(-F.log2(random_value)), F.lit(64))
    running_window = Window.partitionBy(class_col).orderBy(F.desc("_halvings"))
    thresholds = (
        df.groupBy(class_col, log2_bucket.alias("_halvings"))
        .count()
        .withColumn("_covered", F.sum("count").over(running_window))
        .filter((F.col("_covered") >= sample_size) & (F.col("_halvings") > 0))
        .groupBy(class_col)
        .agg(F.max("_halvings").alias("_halvings"))
    )
    candidates = (
        lookup_join(df, thresholds, class_col, "left", null_safe=True)
        .filter(log2_bucket >= F.coalesce("_halvings", F.lit(0)))
        .drop("_halvings")
    )
    ranked = with_random_position(
        candidates, class_col, random_value, largest_class=3 * sample_size
    )
    return ranked.filter(F.col("position") <= sample_size).select(
        *df.columns, F.col("position").cast("int").alias("draw_rank")
    )
