"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Hashable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import pin, stage
from tillmark.session import get_max_slice_rows


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)`` of any primitive type.

    Returns each connected node's ``name`` with ``group_name``, the smallest name in its component,
    and ``group_size``. Each iteration merges every node into the neighbour with the lowest hash,
    which shrinks the graph by a constant factor, so even a long path takes few iterations. Once
    the remaining edges fit in one slice, they are resolved in memory with union-find.
    """
    remaining = stage(_deduplicate_edges(edges))
    contractions = []
    for iteration in count():
        if remaining.rows <= get_max_slice_rows(edges.sparkSession):
            break
        representatives = pin(_choose_representatives(remaining.frame, iteration))
        contractions.append(representatives)
        remaining = stage(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining.frame, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    output_schema = remaining.frame.toDF("name", "leader").schema
    assignments = pin(
        remaining.frame.coalesce(1).mapInPandas(_union_find, output_schema)
    )
    for representatives in reversed(contractions):
        assignments = pin(_relabel_nodes(representatives, "leader", assignments))
    components = assignments.groupBy("leader").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(
        assignments, components, "leader", key_counts=F.col("group_size")
    ).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges."""
    without_loops = edges.where(F.col("a") != F.col("b"))
    return without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("name"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("name").agg(F.min("offer")["name"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("name").alias(column), F.col("leader").alias("_renamed")
    )
    joined = lookup_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pd.DataFrame(
            {"name": list(parents), "leader": [find_root(node) for node in parents]}
        )
