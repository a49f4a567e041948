"""Test co-visits, connected components, random walks and embeddings on synthetic payments."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import (
    assert_count_within_tolerance,
    collect_sorted_rows,
    write_tables,
)
from tillmark.operators.components import find_connected_components
from tillmark.operators.covisits import build_graph_edges
from tillmark.operators.walks import generate_random_walks
from tillmark.plans import graph, sql
from tillmark.settings import TrainerSettings, RandomWalkSettings
from tillmark.sources.tables import create_small_dataframe

START_TIME = datetime(1969, 12, 1)


def _write_transaction_feed(folder, visits):
    """Write input tables with one transaction per ``(card, merchant, offset from START_TIME)``."""
    rows = [
        (tr_id, START_TIME + elapsed, merchant, None, 1.0, card, START_TIME)
        for tr_id, (card, merchant, elapsed) in enumerate(visits)
    ]
    return write_tables(folder, {"card_transactions": rows})


def _assert_transitions_match_weights(walks, edges, settings):
    weights = defaultdict(Counter)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    expected_starts = [
        (name, i + 1) for name in sorted(weights) for i in range(settings.number)
    ]
    assert sorted(walk[:2] for walk in walks) == expected_starts
    transitions = defaultdict(Counter)
    for start, _, path in walks:
        assert path[0] == start and len(path) == settings.size
        for src, dst in pairwise(path):
            transitions[src][dst] += 1
    for src, counts in transitions.items():
        assert counts.keys() <= weights[src].keys()
        for dst, weight in weights[src].items():
            assert_count_within_tolerance(
                counts[dst], np.full(counts.total(), weight / weights[src].total())
            )


def test_covisit_window_is_two_days_inclusive(spark, tmp_path):
    two_days = timedelta(days=2)
    microsecond = timedelta(microseconds=1)
    visits = [(1, "a", timedelta()), (1, "b", timedelta()), (1, "c", two_days)]
    tables = _write_transaction_feed(
        tmp_path, [*visits, (1, "d", two_days + microsecond), (2, "e", microsecond)]
    )
    assert collect_sorted_rows(graph.merchant_edges(spark, tables.folder)) == [
        (*pair, 1, 1) for pair in ("ab", "ac", "bc", "cd")
    ]


def test_edges_match_brute_force_with_skewed_cards(spark, tmp_path, any_scale):
    rng = random.Random(5)
    visits = [
        (
            rng.choice([1, 1, 2, rng.randrange(99)]),
            f"shop {int(rng.paretovariate(0.5))}",
            timedelta(hours=12 * rng.randrange(160), microseconds=rng.randrange(2)),
        )
        for _ in range(900)
    ]
    tables = _write_transaction_feed(tmp_path, visits)
    tables.assert_states(
        graph.MERCHANT_EDGES_SQL, graph.merchant_edges(spark, tables.folder)
    )


def test_counts_billions_of_pairs_without_materializing_them(spark):
    feed_df = spark.range(150_000).select(
        F.col("id").alias("tr_id"),
        (F.col("id") % 3).cast("string").alias("tr_merchant"),
        F.lit(1).cast("bigint").alias("card_id"),
        F.expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)").alias(
            "tr_date"
        ),
    )
    assert collect_sorted_rows(build_graph_edges(feed_df, 2)) == [
        (*pair, 50_000**2, 1) for pair in ("01", "02", "12")
    ]


def test_long_chains_and_hubs_each_form_one_connected_component(spark, any_scale):
    chain = [f"chain {n:02}" for n in range(40)]
    spokes = [f"spoke {n:02}" for n in range(30)]
    edges = [
        *pairwise(chain),
        *(("z hub", spoke) for spoke in spokes),
        ("", "é"),
        ("é", ""),
    ]
    components_df = find_connected_components(
        create_small_dataframe(spark, edges, "a string, b string")
    )
    assert sorted(collect_sorted_rows(components_df)) == sorted(
        (name, names[0], len(names))
        for names in (chain, [*spokes, "z hub"], ["", "é"])
        for name in names
    )


def test_random_walk_transitions_match_edge_weights(spark, any_scale):
    edges = [("hub", f"spoke {n}", 3**n) for n in range(6)] + [("", "spoke 0", 1)]
    settings = RandomWalkSettings(size=3, number=400)
    edges_df = create_small_dataframe(
        spark, edges, "merchant_a string, merchant_b string, weight bigint"
    )
    _assert_transitions_match_weights(
        collect_sorted_rows(generate_random_walks(edges_df, settings)), edges, settings
    )


def test_shopping_trips_include_only_frequent_merchants(spark, tables):
    frequent_sql = (
        f"(SELECT tr_merchant FROM {sql.MERCHANT_ROW_COUNTS} WHERE row_count >= 100)"
    )
    edges = tables.fetch(
        f"SELECT merchant_a, merchant_b, weight FROM ({graph.MERCHANT_EDGES_SQL}) "
        f"WHERE merchant_a IN {frequent_sql} AND merchant_b IN {frequent_sql}"
    )
    walks = collect_sorted_rows(graph.shopping_trips(spark, tables.folder))
    _assert_transitions_match_weights(walks, edges, RandomWalkSettings())


def test_merchants_with_shared_customers_have_similar_embeddings(spark, tmp_path):
    rng = random.Random(9)
    merchants_by_town = [
        [f"{town} shop {n}" for n in range(5)] + ["chain"] for town in range(3)
    ]
    visits = [
        (card, rng.choice(merchants_by_town[card % 3]), timedelta(day))
        for card in range(30)
        for day in range(80)
    ]
    vectors_df = graph.merchant_vectors(
        spark,
        _write_transaction_feed(tmp_path, visits).folder,
        trips=RandomWalkSettings(number=200),
        settings=TrainerSettings(dim=8),
    )
    vectors = dict(collect_sorted_rows(vectors_df))
    del vectors["chain"]
    assert len(vectors) == 15
    for name, vector in vectors.items():
        nearest = sorted(vectors, key=lambda other: -np.dot(vector, vectors[other]))[:5]
        assert {other[0] for other in nearest} == {name[0]}
