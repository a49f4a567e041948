"""Test skew-aware joins and rankings that distribute hot keys and large tables across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import limits, to_local_path, get_physical_plan, collect_sorted_rows
from tillmark.functions.draws import uniform
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_random_position, with_running_totals
from tillmark.operators.staging import stage
from tillmark.session import get_shared_folder
from tillmark.sources.tables import create_small_dataframe


@pytest.fixture
def skewed(spark):
    """Return 1,200 rows, of which 75% have the key ``hot`` and some have a null key."""
    id_col = F.col("id")
    key = F.when(id_col % 4 > 0, "hot").when(
        id_col % 5 > 0, (id_col % 7).cast("string")
    )
    return spark.range(1200, numPartitions=12).select("id", key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("3", 2), ("3", 3), (None, 4), ("unused", 5)]
    return create_small_dataframe(spark, rows, "key string, value int")


def _largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_scale, skewed, lookup, how):
    joined_df = lookup_join(skewed, lookup, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how).select(*joined_df.columns)
    )


def test_precomputed_counts_salt_hot_key_without_scanning_input(spark, skewed):
    staged_counts = stage(skewed.groupBy("key").count())
    with limits(spark, broadcast_bytes=0, slice_rows=20):
        failing_df = skewed.filter("raise_error('computed too early') IS NULL")
        assert "_salt" in get_physical_plan(
            lookup_join(failing_df, staged_counts, "key", key_counts=F.col("count"))
        )
        joined_df = lookup_join(skewed, staged_counts, "key", key_counts=F.col("count"))
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(staged_counts.frame, "key").select(*joined_df.columns)
        )


def test_null_safe_lookup_join_matches_null_keys(any_scale, skewed, lookup):
    joined_df = lookup_join(skewed, lookup, "key", null_safe=True).filter("key IS NULL")
    assert collect_sorted_rows(joined_df.select("value")) == [(4,)] * 60


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = get_physical_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_sort_merge_join_and_salts_hot_key(spark, skewed, lookup):
    with limits(spark, broadcast_bytes=0, slice_rows=100):
        joined_df = lookup_join(skewed, lookup, "key", "left")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert _largest_partition_fraction(joined_df) < 0.6


def test_running_totals_match_plain_window(any_scale, skewed):
    weight = F.col("id") % 5
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum(weight).over(window.orderBy(F.desc("id"))) - weight,
        F.sum(weight).over(window),
    )
    actual_df = with_running_totals(skewed, [F.desc("id")], ["key"], weight=weight)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_random_positions_match_plain_window(any_scale, skewed):
    random_col = uniform("test", 0, "id")
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.row_number().over(window.orderBy(random_col)), F.count("*").over(window)
    )
    assert collect_sorted_rows(
        with_random_position(skewed, "key", random_col)
    ) == collect_sorted_rows(expected_df)


def test_hot_key_is_ranked_across_multiple_partitions(spark, skewed):
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=100):
        ranked = stage(with_random_position(skewed, "key", uniform("test", 0, "id")))
        assert _largest_partition_fraction(ranked.frame) < 0.6


def test_stage_collects_metrics_and_checkpoints_to_shared_folder(spark):
    shared_dir = to_local_path(get_shared_folder(spark))
    before = set(shared_dir.glob("*/rdd-*"))
    df = create_small_dataframe(
        spark, [(["x" * 5000, "y"], 2), (None, 3)], "words array<string>, n int"
    )
    staged = stage(df, total=F.sum("n"))
    assert (staged.rows, staged.metrics) == (2, {"total": 5})
    assert 5000 < staged.size < 5500
    assert set(shared_dir.glob("*/rdd-*")) - before
    assert collect_sorted_rows(staged.frame) == collect_sorted_rows(df)
