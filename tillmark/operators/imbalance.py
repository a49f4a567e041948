"""Measure class imbalance. All functions take per-class row counts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ranking import with_running_totals


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def summarize_imbalance(class_counts: DataFrame) -> DataFrame:
    """Return one row with the range, median, concentration and Gini index of the class sizes.

    Classes of equal size are grouped together. The Gini index needs no pairwise comparison: when
    sorted by size, each group's classes are larger than all before it and smaller than all after.
    """
    size = F.col("row_count")
    frequency = F.col("alike")
    histogram = class_counts.groupBy("row_count").agg(F.count("*").alias("alike"))
    cumulative = with_running_totals(
        histogram, ["row_count"], classes=frequency, mass=frequency * size
    )

    num_smaller = F.col("classes_before")
    num_classes = F.col("classes_total")
    total_rows = F.col("mass_total")
    num_larger = num_classes - num_smaller - frequency
    larger_class_rows = total_rows - F.col("mass_before") - frequency * size
    rows_to_half = F.shiftright(total_rows + 1, 1) - larger_class_rows
    reaches_half = (rows_to_half > 0) & (rows_to_half <= frequency * size)
    median_index = (num_classes - 1) / 2
    lower_median = F.max(F.when(num_smaller <= F.floor(median_index), size))
    upper_median = F.max(F.when(num_smaller <= F.ceil(median_index), size))
    return cumulative.agg(
        _sum_or_zero(frequency).alias("merchants"),
        _sum_or_zero(frequency * size).alias("total_rows"),
        F.min(size).alias("min_rows"),
        ((lower_median + upper_median) / 2).alias("median_rows"),
        F.max(size).alias("max_rows"),
        F.max(size / total_rows).alias("top_share"),
        F.max(F.when(reaches_half, num_larger + F.ceil(rows_to_half / size))).alias(
            "merchants_for_half"
        ),
        F.sum(
            (frequency * size / total_rows) * ((num_smaller - num_larger) / num_classes)
        ).alias("gini"),
    )


def sweep_sampling(
    class_counts: DataFrame, sample_sizes: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Compute capped sampling statistics for each sample size and threshold in one aggregation."""
    size = F.col("row_count")

    def build_stats(sample_size: int, threshold: int) -> Column:
        meets_threshold = size >= threshold
        return F.struct(
            F.lit(sample_size).alias("sample_size"),
            F.lit(threshold).alias("count_threshold"),
            F.count_if(meets_threshold).alias("merchants_kept"),
            F.count_if(~meets_threshold).alias("merchants_dropped"),
            F.count_if(meets_threshold & (size > sample_size)).alias(
                "merchants_capped"
            ),
            _sum_or_zero(F.when(meets_threshold, size)).alias("rows_covered"),
            _sum_or_zero(
                F.when(meets_threshold, F.least(size, F.lit(sample_size)))
            ).alias("expected_rows"),
        )

    stats = F.array(
        *(build_stats(*params) for params in product(sample_sizes, thresholds))
    )
    return class_counts.agg(stats.alias("outcomes")).select(F.inline("outcomes"))
