"""Approximate aggregations using fixed-size sketches, for when exact results need a costly shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import to_month_start
from tillmark.operators.corpus import explode_ngrams
from tillmark.operators.evaluation import PERCENTS

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14

_MERGE_GROUPS = 1000


def _merge_group() -> Column:
    """Return the key for a two-stage merge, so no task reads a sketch from every partition."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of non-null values, hashed first because HLL skips empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def find_heavy_hitters(
    df: DataFrame, class_col: str, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return ``estimated_rows`` and ``total_rows`` for classes with at least ``min_share`` of rows.

    No class below ``min_share - error`` is reported. A frequent-items sketch with ``8 / error``
    counters is accurate to within ``error / 2``, so the cutoff is ``min_share - error / 2``.
    """
    k = math.ceil(1 / (min_share - error))
    num_counters = math.ceil(8 / error)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(class_col), F.lit(num_counters)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(k))
    return (
        df.filter(F.col(class_col).isNotNull())
        .select(class_col, _merge_group())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(
            F.lit("all")
        )  # Unlike a global aggregate, this returns no rows for empty input.
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias(class_col, "estimated_rows"), "total_rows")
        .filter(
            F.col("estimated_rows") >= (min_share - error / 2) * F.col("total_rows")
        )
    )


def build_monthly_narrative_sketches(payments: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of narratives per merchant and posting month."""
    return payments.groupBy(
        "tr_merchant", to_month_start(F.col("posted_at")).alias("posted_month")
    ).agg(
        F.count("*").alias("row_count"),
        _distinct_sketch(F.col("tr_description")).alias("sketch"),
    )


def estimate_distinct_narratives(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each merchant's distinct narratives across months."""
    return sketches.groupBy("tr_merchant").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_narratives"),
    )


def estimate_ngram_cardinality(
    examples: DataFrame, max_n: int, num_buckets: int
) -> DataFrame:
    """Return occurrences, estimated cardinality and hash bucket load for each n-gram length."""
    ngram_stats = (
        explode_ngrams(examples, max_n)
        .select("n", "ngram", _merge_group())
        .groupBy("n", "merge_group")
        .agg(
            F.count("*").alias("occurrences"),
            _distinct_sketch(F.col("ngram")).alias("sketch"),
        )
        .groupBy("n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_ngrams"),
        )
    )
    lengths = examples.sparkSession.range(1, max_n + 1, numPartitions=1)
    return (
        lengths.select(F.col("id").cast("int").alias("n"))
        .join(ngram_stats, "n", "left")
        .fillna(0)
        .withColumn("bucket_load", F.col("estimated_ngrams") / num_buckets)
    )


def estimate_accuracy_quantiles(
    class_metrics: DataFrame, group_cols: Sequence[str], error: float = 0.001
) -> DataFrame:
    """Estimate class accuracy quantiles per group and ``pct``, within relative rank ``error``."""
    fractions = [percent / 100 for percent in PERCENTS]
    quantiles = F.percentile_approx("accuracy", fractions, math.ceil(1 / error))
    quantiles_by_percent = F.map_from_arrays(F.lit(list(PERCENTS)), "quantiles")
    return (
        class_metrics.groupBy(*group_cols)
        .agg(F.count("*").alias("merchants"), quantiles.alias("quantiles"))
        .select("*", F.explode(quantiles_by_percent).alias("pct", "accuracy"))
        .select(*group_cols, "pct", "merchants", "accuracy")
    )
