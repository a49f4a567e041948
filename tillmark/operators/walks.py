"""Generate weighted random walks using one join per step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_running_totals
from tillmark.operators.staging import pin, ensure_min_partitions, stage
from tillmark.settings import RandomWalkSettings


def generate_random_walks(
    edges: DataFrame, settings: RandomWalkSettings = RandomWalkSettings()
) -> DataFrame:
    """Generate walks from every merchant over undirected ``(merchant_a, merchant_b, weight)`` edges.

    Returns ``start_merchant``, ``trip_no`` and ``stops``. A merchant's edges split [0, 1) into
    intervals proportional to their weights. The same range is also split into equal slots, one per
    edge, and each walk joins on the slot of its random value. A step therefore matches about two
    edges, even at a high-degree node, and no adjacency list is ever collected into a single row.
    """
    transitions = stage(_build_transitions(pin(edges)))
    start_nodes = transitions.frame.filter((F.col("low") == 0) & (F.col("slot") == 0))
    walks = ensure_min_partitions(start_nodes.select("here", "degree")).select(
        F.col("here").alias("start_merchant"),
        F.explode(F.sequence(F.lit(1), F.lit(settings.number))).alias("trip_no"),
        F.array("here").alias("stops"),
        "here",
        F.col("degree").alias("choices"),
    )
    random_value = F.col("draw")
    for step in range(1, settings.size):
        walks_with_slot = walks.withColumn(
            "draw", uniform(f"step {step}", settings.seed, "start_merchant", "trip_no")
        ).withColumn("slot", F.floor(random_value * F.col("choices")))
        if not transitions.is_small:
            walks_with_slot = pin(
                walks_with_slot
            )  # Hot key detection would otherwise recompute all earlier steps.
        walks = (
            lookup_join(walks_with_slot, transitions, ["here", "slot"])
            .filter((F.col("low") <= random_value) & (random_value < F.col("high")))
            .select(
                "start_merchant",
                "trip_no",
                F.array_append("stops", F.col("there")).alias("stops"),
                F.col("there").alias("here"),
                F.col("degree_there").alias("choices"),
            )
        )
    return walks.select("start_merchant", "trip_no", "stops")


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return each directed edge with its cumulative probability interval, once per overlapping slot."""
    endpoint_cols = [("merchant_a", "merchant_b"), ("merchant_b", "merchant_a")]
    directions = [
        F.struct(F.col(src).alias("here"), F.col(dst).alias("there"))
        for src, dst in endpoint_cols
    ]
    directed_edges = edges.select(F.inline(F.array(*directions)), "weight")
    degrees = directed_edges.groupBy("there").agg(F.count("*").alias("degree_there"))
    edges_with_totals = with_running_totals(
        directed_edges, ["there"], ["here"], mass=F.col("weight"), edges=F.lit(1)
    )
    preceding_weight = F.col("mass_before")
    total_weight = F.col("mass_total")
    degree = F.col("degree")
    slots = F.sequence(F.floor(F.col("low") * degree), F.floor(F.col("high") * degree))
    return (
        lookup_join(edges_with_totals, degrees, "there")
        .select(
            "here",
            "there",
            F.col("edges_total").alias("degree"),
            "degree_there",
            (preceding_weight / total_weight).alias("low"),
            ((preceding_weight + F.col("weight")) / total_weight).alias("high"),
        )
        .withColumn("slot", F.explode(slots))
    )
