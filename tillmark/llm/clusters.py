"""Cluster near duplicates by connected components, without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.components import find_connected_components
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import pin


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given edges ``(left, right)``.

    Tasks emit these node-to-root edges instead of the original pairs: they preserve connectivity
    with at most one edge per node.
    """
    parents = np.arange(n_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def min_value_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its component's min ``value``, as ``smallest``."""
    components = find_connected_components(edges).select(
        F.col("name").alias("node"), "group_name"
    )
    members = pin(components.join(nodes.select("node", "value"), "node"))
    min_values = members.groupBy("group_name").agg(F.min("value").alias("smallest"))
    return lookup_join(members, min_values, "group_name").select("node", "smallest")
