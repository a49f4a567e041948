"""Test that approximate results are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tillmark.operators.sketches import find_heavy_hitters
from tillmark.plans import estimates, sql
from tillmark.plans.corpus import NGRAM_POSITIONS_SQL, hashed_ngram_features
from tillmark.plans.evaluation import MERCHANT_ACCURACY_SQL


def test_approx_heavy_merchants(spark, tables):
    exact = dict(tables.fetch(f"SELECT * FROM {sql.MERCHANT_ROW_COUNTS}"))
    total = sum(exact.values())
    actual = collect_sorted_rows(estimates.approx_heavy_merchants(spark, tables.folder))
    assert {name for name, n in exact.items() if n >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, total_rows in actual:
        assert exact[name] >= 0.009 * total
        assert abs(estimate - exact[name]) <= 0.001 * total
        assert total_rows == total


def test_heavy_hitters_with_far_more_classes_than_counters(spark):
    slot = F.col("id") % 1000
    name = (
        F.when(slot < 333, "third")
        .when(slot < 343, "just in")
        .when(slot < 351, "just out")
    )
    df = spark.range(300_000).select(
        name.otherwise(F.col("id").cast("string")).alias("name")
    )
    actual = {
        row.name: row.estimated_rows for row in find_heavy_hitters(df, "name").collect()
    }
    assert actual.keys() == {"third", "just in"}
    assert abs(actual["third"] - 99_900) <= 300 and abs(actual["just in"] - 3000) <= 300


def test_approx_distinct_narratives(spark, tables):
    exact = tables.fetch(
        f"SELECT tr_merchant, count(*), count(DISTINCT tr_description) FROM {sql.PAYMENTS} "
        "GROUP BY ALL"
    )
    actual = collect_sorted_rows(
        estimates.approx_distinct_narratives(spark, tables.folder)
    )
    for (*key, estimate), (*exact_key, distinct) in zip(
        sorted(actual), sorted(exact), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - distinct) <= (0.05 * distinct + 2 if distinct else 0)


def test_approx_ngram_cardinality(spark, tables):
    exact = tables.fetch(
        f"SELECT n, count(*), count(DISTINCT ngram) FROM ({NGRAM_POSITIONS_SQL}) GROUP BY n"
    )
    actual = collect_sorted_rows(
        estimates.approx_ngram_cardinality(spark, tables.folder)
    )
    for (*key, estimate, load_factor), (*exact_key, distinct) in zip(
        actual, sorted(exact), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - distinct) <= 0.05 * distinct + 2
        assert load_factor == estimate / 2_000_000


def test_approx_accuracy_quantiles(spark, tables):
    exact = dict(
        tables.fetch(
            f"SELECT run_id, list_sort(list(accuracy)) FROM ({MERCHANT_ACCURACY_SQL}) GROUP BY ALL"
        )
    )
    actual = collect_sorted_rows(
        estimates.approx_accuracy_quantiles(spark, tables.folder)
    )
    percentiles = (5, 25, 50, 75, 95)
    assert sorted(row[:2] for row in actual) == [
        (run, p) for run in sorted(exact) for p in percentiles
    ]
    for run, percentile, num_merchants, accuracy in actual:
        assert num_merchants == len(exact[run]) and accuracy in exact[run]
        min_rank = bisect_left(exact[run], accuracy) + 1
        max_rank = bisect_right(exact[run], accuracy)
        tolerance = 0.01 * num_merchants + 1
        assert (
            min_rank - tolerance
            <= num_merchants * percentile / 100
            <= max_rank + tolerance
        )


def test_hashed_features_have_exact_counts_and_few_collisions(spark, tables):
    features_df = hashed_ngram_features(spark, tables.folder)
    tables.assert_states(
        "SELECT line_id, ngram, count(*)::INT AS occurrences "
        f"FROM ({NGRAM_POSITIONS_SQL}) GROUP BY ALL",
        features_df.drop("bucket"),
    )
    assignments = collect_sorted_rows(features_df.select("ngram", "bucket").distinct())
    buckets = {bucket for _, bucket in assignments}
    assert len(dict(assignments)) == len(assignments)
    assert min(buckets) >= 0 and max(buckets) < 2_000_000
    assert len(buckets) >= 0.95 * 2_000_000 * (
        1 - (1 - 1 / 2_000_000) ** len(assignments)
    )
