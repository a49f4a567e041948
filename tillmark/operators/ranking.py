"""Exact row numbers and running totals that scale to large or skewed groups.

A plain window function processes each group in a single task. Here each group is split into
ordered slices that are summed independently. A small table with one row per slice then supplies
the offset from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.joins import compute_salt_count, lookup_join
from tillmark.operators.staging import stage
from tillmark.session import get_max_slice_rows

_SLICE_COL = "_slice"

# Largest window rank limit that Spark, by default, also applies before the shuffle.
MAX_PUSHDOWN_LIMIT = 1000

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    **weights: Column,
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named integer weight.

    These are the sums over the preceding rows of the group and over the whole group, respectively.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        _SLICE_COL, F.spark_partition_id()
    )
    sliced = stage(partitioned, last_slice=F.max(_SLICE_COL))
    split_groups = sliced.frame if sliced.metrics["last_slice"] else None
    return _compute_sliced_running_totals(
        sliced.frame, split_groups, group_cols, order_by, weights
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order as ``output_col``."""
    running_counts = with_running_totals(df, order_by, _rows=F.lit(1))
    return running_counts.select(
        *df.columns, (F.col("_rows_before") + start).alias(output_col)
    )


def with_random_position(
    df: DataFrame,
    class_col: str,
    random_value: Column,
    largest_class: int | None = None,
) -> DataFrame:
    """Order each class by a uniform random value; add a 1-based ``position`` and ``class_size``.

    Bucketing the random value gives slices of predictable size, so this needs no range partitioning
    and shuffles the rows only once. Passing an upper bound on class size as ``largest_class`` skips
    the scan for large classes when that bound fits in one slice.
    """
    spark = df.sparkSession
    sliced = df.withColumns({"_draw": random_value, _SLICE_COL: F.lit(0)})
    split_groups = None
    if largest_class is None or largest_class > get_max_slice_rows(spark):
        slice_counts = df.groupBy(class_col).agg(
            compute_salt_count(spark, F.count("*")).alias("_slices")
        )
        large_classes = stage(slice_counts.filter(F.col("_slices") > 1))
        if large_classes.rows:
            sliced = lookup_join(
                sliced, large_classes, class_col, "left", null_safe=True
            ).withColumn(
                _SLICE_COL, F.floor(F.col("_draw") * F.coalesce("_slices", F.lit(1)))
            )
            split_groups = sliced.filter(F.col("_slices").isNotNull())
    running_counts = _compute_sliced_running_totals(
        sliced, split_groups, [class_col], ["_draw"], {"_rows": F.lit(1)}
    )
    return running_counts.select(
        *df.columns,
        (F.col("_rows_before") + 1).alias("position"),
        F.col("_rows_total").alias("class_size"),
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    For ``n`` up to ``MAX_PUSHDOWN_LIMIT``, each task shuffles only its local top rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _compute_sliced_running_totals(
    sliced: DataFrame,
    split_groups: DataFrame | None,
    group_cols: Sequence[str],
    order_by: SortOrder,
    weights: dict[str, Column],
) -> DataFrame:
    """Compute running totals; ``split_groups`` holds the groups that may span multiple slices."""
    slice_window = Window.partitionBy(*group_cols, _SLICE_COL).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in weights.items():
        sums[f"{name}_before"] = F.sum(weight).over(running_window) - weight
        sums[f"{name}_total"] = F.sum(weight).over(full_window)

    if split_groups is not None:
        offsets = _compute_slice_offsets(split_groups, group_cols, weights)
        sliced = lookup_join(
            sliced, offsets, [*group_cols, _SLICE_COL], "left", null_safe=True
        )
        sums = {
            name: local_sum + F.coalesce(name, F.lit(0))
            for name, local_sum in sums.items()
        }
    return sliced.withColumns(sums).drop(_SLICE_COL)


def _compute_slice_offsets(
    split_groups: DataFrame, group_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """For each slice, sum the weights over the group's preceding slices and all its other slices."""
    subtotals = split_groups.groupBy(*group_cols, _SLICE_COL).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = {}
    for name in weights:
        offsets[f"{name}_before"] = F.sum(name).over(
            group_window.orderBy(_SLICE_COL)
        ) - F.col(name)
        offsets[f"{name}_total"] = F.sum(name).over(group_window) - F.col(name)
    return subtotals.withColumns(offsets).drop(*weights)
