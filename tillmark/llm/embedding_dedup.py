"""Cluster near-duplicate embeddings by cosine similarity.

Vectors are bucketed by the spherical-cap filters they pass and compared within each bucket. In a
large dataset most bucket collisions are false positives, so compact sketches are shuffled first
and full vectors are sent only to buckets with a candidate match. Three optimizations keep large
groups of duplicates cheap:

- Identical vectors are deduplicated up front.
- Each vector picks an anchor from its buckets. By the triangle inequality, all vectors within half
  the threshold angle of the same anchor are linked to each other. Links in such a *clique* are
  counted without pairwise comparisons.
- The remaining pairs in a bucket are compared in bounded-size tiles, each of which emits at most
  one row per vector.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import align_batches_to_groups
from tillmark.llm.cap_filters import CapFilters, normalize_rows
from tillmark.llm.clusters import find_component_roots, min_value_per_component
from tillmark.llm.columns import AliasedTable
from tillmark.llm.sign_sketches import (
    sketches_to_words,
    find_first_similar,
    max_hamming_distance,
    sketch_vector,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import pin, stage

_BUCKET_KEYS = ["space", "filter"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]

_FILTER_BATCH_SIZE = 1024


def cluster_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    filters: CapFilters = CapFilters(),
    block_rows: int = 1000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Cluster similar vectors, adding ``n_links``, ``component_id`` and ``kept`` columns.

    ``n_links`` is the number of other rows linked directly, ``component_id`` is the minimum id in
    the connected component, and ``kept`` is true for rows with that id. Linked rows always have a
    cosine similarity of at least ``min_cosine`` in double precision. A similar pair is missed if
    it shares no filter (see ``CapFilters``) or, with probability below one in a million, if the
    sketch prefilter rejects it.

    Vectors are compared only if they have the same dimension and, when ``label_col`` is set, the
    same non-null label. Null, empty and zero vectors, and those with null or non-finite elements,
    have no links. Duplicate rows link to each other. A null id is never the minimum and is never
    kept. ``block_rows`` bounds the work per task: it sets the tile side length and the maximum
    bucket size for sketch prefiltering.
    """
    label = F.col(label_col) if label_col else F.lit("")
    table = AliasedTable(
        vectors, id=id_col, vector=vector_col, label=label.cast("string")
    )
    space = F.when(
        _is_finite_nonzero("vector"), F.concat(F.size("vector"), F.lit(" "), "label")
    )
    node_hash = F.unhex(F.md5(F.concat("space", F.to_json("vector"))))
    rows = table.rows.withColumn("space", space).withColumn("node", node_hash)
    nodes = pin(
        rows.filter(F.col("space").isNotNull())
        .groupBy("node", "space", "vector")
        .agg(F.min("id").alias("value"), F.count("*").alias("copies"))
        .withColumns(
            {
                "filters": filters.of("vector"),
                "sketch": sketch_vector("vector", filters.seed),
            }
        )
    )

    members = _with_cliques(
        nodes, _find_candidates(nodes, min_cosine, block_rows), min_cosine
    )
    matches = pin(_compare_within_tiles(_tiles(members, block_rows), min_cosine))
    edges = (
        matches.select("node", "root")
        .union(members.select("node", "clique"))
        .toDF("a", "b")
    )
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("clique_rows"))
    node_cliques = lookup_join(members.select("node", "clique"), clique_sizes, "clique")
    n_links = F.coalesce("clique_rows", "copies") - 1 + F.coalesce("partners", F.lit(0))
    summary = (
        nodes.join(node_cliques, "node", "left")
        .join(
            matches.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(min_value_per_component(nodes, edges), "node", "left")
        .select(
            "node",
            n_links.alias("n_links"),
            F.coalesce("smallest", "value").alias("smallest"),
        )
    )
    component_id = F.coalesce("smallest", "id")
    node_counts = nodes.withColumnRenamed("copies", "count")
    return table.restore(
        lookup_join(
            rows, summary.filter("n_links > 0"), "node", "left", key_counts=node_counts
        ),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=F.coalesce(F.col("id") == component_id, F.lit(False)),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector_col, lambda x: x != 0)


def _find_candidates(nodes: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Return each (``node``, ``filter``) pair that may have a link, with its ``anchor`` in that bucket.

    Buckets too large to prefilter in one task pass through unfiltered to the tiled comparison.
    """
    max_distance = max_hamming_distance(min_cosine)

    def prefilter_by_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, _BUCKET_KEYS):
            first_matches = find_first_similar(
                sketches_to_words(batch["sketch"]), offsets, max_distance
            )
            matched_idx = np.flatnonzero(first_matches >= 0)
            anchors = batch["node"].take(
                np.minimum(matched_idx, first_matches[matched_idx])
            )
            yield batch.select(["node", "filter"]).take(matched_idx).append_column(
                "anchor", anchors
            )

    postings = nodes.select(
        "node", "space", "sketch", F.explode("filters").alias("filter")
    )
    bucket_size = F.col("count")
    shared_buckets = stage(
        postings.groupBy(_BUCKET_KEYS).count().filter(bucket_size > 1)
    )
    if shared_buckets.is_small:
        # Singleton buckets would fail the prefilter anyway, so drop them before the shuffle.
        postings = lookup_join(postings, shared_buckets, _BUCKET_KEYS, "left_semi")
    hot_buckets = stage(shared_buckets.frame.filter(bucket_size > block_rows))
    join_postings = partial(
        lookup_join, postings, keys=_BUCKET_KEYS, key_counts=bucket_size
    )

    regular_postings = (
        join_postings(hot_buckets, how="left_anti") if hot_buckets.rows else postings
    )
    sorted_postings = regular_postings.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "node"
    )
    candidates = sorted_postings.mapInArrow(
        prefilter_by_sketch, "node binary, filter long, anchor binary"
    )
    if not hot_buckets.rows:
        return candidates
    anchors = (
        join_postings(hot_buckets)
        .groupBy(*_BUCKET_KEYS, "count")
        .agg(F.min("node").alias("anchor"))
    )
    return candidates.unionByName(join_postings(anchors).select(candidates.columns))


def _with_cliques(
    nodes: DataFrame, candidates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return candidate nodes with their ``clique``, keeping only their candidate ``filters``."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        dims = left.value_lengths().to_numpy()
        cosines = np.zeros(len(left))
        for dim in np.unique(dims):
            mask = dims == dim
            cosines[mask] = np.vecdot(
                *(normalize_rows(side.filter(mask)) for side in (left, right))
            )
        return pa.array(cosines)

    assignments = pin(
        candidates.groupBy("node").agg(
            F.min("anchor").alias("anchor"),
            F.sort_array(F.collect_list("filter")).alias("filters"),
        )
    )
    anchor_vectors = nodes.select(
        F.col("node").alias("anchor"), F.col("vector").alias("anchor_vector")
    )
    anchors = anchor_vectors.join(assignments.select("anchor").distinct(), "anchor")
    members = lookup_join(
        nodes.drop("filters").join(assignments, "node"), anchors, "anchor"
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
    is_near_anchor = cosine_similarity("vector", "anchor_vector") >= half_angle_cosine
    clique = (
        F.when(is_near_anchor, F.col("anchor")).otherwise(F.col("node")).alias("clique")
    )
    return pin(members.select("node", "space", "vector", "copies", "filters", clique))


def _tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each block to its tiles (block pairs).

    A bucket's largest clique gets dedicated blocks that are never paired with each other. A
    single-clique bucket therefore needs no comparisons, and a few nodes outside the clique cost
    only one pass over it.
    """
    postings = members.select("*", F.posexplode("filters").alias("place", "filter"))
    clique_sizes = postings.groupBy(*_BUCKET_KEYS, "clique").count()
    largest = F.max(F.struct("count", "clique"))
    layout = clique_sizes.groupBy(_BUCKET_KEYS).agg(
        largest["clique"].alias("largest"),
        F.ceil(largest["count"] / block_rows).alias("own_blocks"),
        F.ceil((F.sum("count") - largest["count"]) / block_rows).alias("other_blocks"),
    )
    multi_clique_postings = lookup_join(
        postings, layout.filter(F.col("other_blocks") > 0), _BUCKET_KEYS
    )

    in_largest = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")
    clique_blocks = F.col("own_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_largest, other_blocks + F.pmod(node_hash, clique_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + clique_blocks) - 1,
    )
    return multi_clique_postings.withColumns(
        {"block": block, "facing": F.explode(paired_blocks)}
    ).select(
        *_BUCKET_KEYS,
        F.least("block", "facing").alias("low"),
        F.greatest("block", "facing").alias("high"),
        "block",
        "node",
        "clique",
        "copies",
        "vector",
        F.slice("filters", 1, F.col("place")).alias("earlier"),
    )


def _compare_within_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the linked row count and local component root for each linked node in each tile."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, _TILE_KEYS):
            link_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for start, end in pairwise(offsets):
                tile = batch[start:end]
                left, right = _find_similar_pairs(tile, min_cosine)
                copies = tile["copies"].to_numpy()
                np.add.at(
                    link_counts,
                    start + np.append(left, right),
                    copies[np.append(right, left)],
                )
                roots[start:end] = start + find_component_roots(len(tile), left, right)
            columns = [batch["node"], link_counts, batch["node"].take(roots)]
            yield pa.record_batch(columns, ["node", "partners", "root"]).filter(
                link_counts > 0
            )

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return sorted_tiles.mapInArrow(
        compare_tiles, "node binary, partners long, root binary"
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs from different cliques.

    To avoid double counting, a pair is reported only under the first filter its rows share.
    """
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    unit_vectors = normalize_rows(tile["vector"])
    is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if low == high:
        is_match &= left[:, None] < right
    if is_match.any():
        cliques = tile["clique"].dictionary_encode().indices.to_numpy()
        is_match &= cliques[left, None] != cliques[right]
        row_idx = np.repeat(
            np.arange(len(tile)), tile["earlier"].value_lengths().to_numpy()
        )
        earlier_filters = (
            tile["earlier"].flatten().dictionary_encode().indices.to_numpy()
        )
        batch_ids, col_idx = np.divmod(earlier_filters, _FILTER_BATCH_SIZE)
        for batch_id in np.unique(batch_ids):
            membership = np.zeros((len(tile), col_idx.max() + 1), np.float32)
            membership[
                row_idx[batch_ids == batch_id], col_idx[batch_ids == batch_id]
            ] = 1
            is_match &= membership[left] @ membership[right].T == 0
    left_idx, right_idx = np.nonzero(is_match)
    return left[left_idx], right[right_idx]
