"""Join a large, possibly skewed DataFrame to a lookup table of unknown size."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.staging import StagedDataFrame, stage
from tillmark.session import get_shuffle_partitions, get_max_slice_rows

UNIQUE = "unique"

_MAX_HOT_KEYS = 10_000

# Number of rows sampled per slice to detect hot keys.
_SAMPLES_PER_SLICE = 200

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 4


def compute_salt_count(spark: SparkSession, row_count: Column) -> Column:
    """Return the number of salts for a key with ``row_count`` rows: 1 unless it exceeds a slice."""
    num_tasks = F.least(
        row_count / get_max_slice_rows(spark), F.lit(get_shuffle_partitions(spark))
    )
    num_salts = F.ceil(num_tasks * _SALTS_PER_TASK).cast("int")
    return F.when(row_count > get_max_slice_rows(spark), num_salts).otherwise(1)


def estimate_key_counts(
    rows: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Estimate the row ``count`` of frequent keys from a sample.

    If ``expand`` is given, it derives the keyed rows from ``rows`` and runs on the sample only.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_max_slice_rows(rows.sparkSession))
    if expand:
        sampled = expand(rows.sample(fraction, seed=0))
    else:
        sampled = rows.select(*keys).sample(fraction, seed=0)
    return sampled.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | StagedDataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    key_counts: DataFrame | Column | Literal["unique"] | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to a lookup table, handling skewed join keys in ``rows``.

    The lookup is materialised and measured first. If it is small it is broadcast and ``rows`` is
    not shuffled. Otherwise both sides are shuffled, with hot keys salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other.

    Detecting hot keys evaluates ``rows`` a second time. To avoid that, pass ``key_counts``: a table
    of keys with their ``count`` in ``rows``, a lookup column holding that count, or ``UNIQUE`` if
    there are no duplicate keys. The counts affect only partitioning, never the join result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    staged = lookup if isinstance(lookup, StagedDataFrame) else stage(lookup)
    if staged.is_small:
        return _join_on_keys(rows, F.broadcast(staged.frame), keys, how, null_safe)
    if key_counts is None:
        key_counts = estimate_key_counts(rows, keys)
    elif isinstance(key_counts, Column):
        key_counts = staged.frame.select(*keys, key_counts.alias("count"))
    if key_counts == UNIQUE or not (hot_keys := _find_hot_keys(key_counts, keys)).rows:
        return _join_on_keys(rows, staged.frame.hint("merge"), keys, how, null_safe)

    # The salt is derived from the input partition id, so it spreads even identical rows and is
    # stable across task retries. Lookup rows for a hot key are replicated once per salt.
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = _with_salt(
        rows, keys, hot_keys, F.pmod(F.spark_partition_id(), num_salts)
    )
    salted_lookup = _with_salt(
        staged.frame, keys, hot_keys, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_on_keys(
        salted_rows, salted_lookup.hint("merge"), [*keys, "_salt"], how, null_safe
    ).drop("_salt")


def _join_on_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(key_counts: DataFrame, keys: list[str]) -> StagedDataFrame:
    """Return the hash of each hot key and the number of salts it needs.

    Keys outside the top ``_MAX_HOT_KEYS`` hold too small a fraction of the rows to cause
    stragglers, so they are omitted and the result is always small enough to broadcast.
    """
    spark = key_counts.sparkSession
    return stage(
        key_counts.filter(F.col("count") > get_max_slice_rows(spark))
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(F.max("count").alias("count"))
        .withColumn("_salts", compute_salt_count(spark, F.col("count")))
        .orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
    )


def _with_salt(
    df: DataFrame, keys: list[str], hot_keys: StagedDataFrame, salt: Column
) -> DataFrame:
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    joined = _join_on_keys(
        hashed, F.broadcast(hot_keys.frame.drop("count")), ["_key_hash"], "left", False
    )
    return joined.select(*df.columns, salt.alias("_salt"))
