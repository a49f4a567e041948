"""Similarity search, card profiles and customer segmentation based on merchant vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.vectors import pack_vector, to_matrix, unpack_vector
from tillmark.models.shards import SparseWeightMatrix, cogroup_block_pairs
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import top_n_per_group
from tillmark.operators.staging import stage
from tillmark.session import get_max_slice_rows

_ROW_BATCH_SIZE = 128

# Number of merchants on each side of a tile, as a fraction of the maximum rows per slice.
_TILE_SIZE_FRACTION = 0.1


def find_similar_merchants(vectors: DataFrame, dim: int, top_n: int) -> DataFrame:
    """Find the ``top_n`` nearest neighbours of each ``tr_merchant`` by ``vector`` cosine similarity.

    Returns ``place``, ``similar_merchant`` and ``similarity``, with ties broken by name. The search
    is exact. Merchant blocks are multiplied in tiles, and each tile emits only its top candidates.
    """
    staged = stage(
        vectors.select("tr_merchant", pack_vector("vector", dim).alias("vector"))
    )
    num_blocks = max(
        math.ceil(
            staged.rows
            / (get_max_slice_rows(vectors.sparkSession) * _TILE_SIZE_FRACTION)
        ),
        1,
    )

    def normalize_vectors(merchants: pa.Table) -> np.ndarray:
        matrix = to_matrix(merchants["vector"], dim).astype(np.float64)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-30)

    def find_tile_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("tr_merchant")
        left = normalize_vectors(queries)
        right = normalize_vectors(candidates)
        top_indices = np.zeros((len(queries), min(top_n + 1, len(candidates))), np.intp)
        similarities = np.zeros(top_indices.shape)
        for start in range(0, len(queries), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            # Round so that identical vectors tie regardless of their position in a tile.
            scores = (left[batch] @ right.T).round(12)
            for rank in range(top_indices.shape[1]):
                max_cells = np.arange(len(scores)), scores.argmax(axis=1)
                top_indices[batch, rank], similarities[batch, rank] = (
                    max_cells[1],
                    scores[max_cells],
                )
                scores[max_cells] = -np.inf
        query_names = queries["tr_merchant"].take(
            np.indices(top_indices.shape)[0].ravel()
        )
        match_names = candidates["tr_merchant"].take(top_indices.ravel())
        pairs = {
            "tr_merchant": query_names,
            "similar_merchant": match_names,
            "similarity": similarities.ravel(),
        }
        return pa.table(pairs).filter(pc.not_equal(query_names, match_names))

    block_args = staged.frame, "tr_merchant", num_blocks
    candidate_pairs = cogroup_block_pairs(*block_args, *block_args).applyInArrow(
        find_tile_candidates,
        "tr_merchant string, similar_merchant string, similarity double",
    )
    return top_n_per_group(
        candidate_pairs,
        ["tr_merchant"],
        [F.desc("similarity"), "similar_merchant"],
        top_n,
    )


def build_card_profiles(payments: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Return the ``row_count`` and ``profile`` (mean merchant vector) of each ``card_id``.

    Transactions are deduplicated and count only if they have a date and their merchant has a
    vector. High-volume cards are not truncated; they are split across several tasks.
    """
    transactions = (
        payments.select("tr_id", "card_id", "tr_merchant", "tr_date")
        .dropna()
        .drop("tr_date")
    )
    matched = lookup_join(
        transactions, vectors.select("tr_merchant"), "tr_merchant", "left_semi"
    )
    entries = matched.groupBy("card_id", "tr_merchant").agg(
        F.count_distinct("tr_id").cast("double")
    )
    packed_vectors = vectors.select("tr_merchant", pack_vector("vector", dim)).toDF(
        "id", "vector"
    )
    means = SparseWeightMatrix(entries.toDF("id", "member", "weight")).means(
        packed_vectors, dim
    )
    return means.select(
        F.col("id").alias("card_id"),
        F.col("weight").cast("bigint").alias("row_count"),
        unpack_vector("vector", dim).alias("profile"),
    )


def with_segments(profiles: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Add a ``segment`` by k-means on ``profile``. Identical profiles get the same segment."""
    if num_segments < 1:
        raise ValueError("there must be at least one segment")
    staged = stage(profiles)
    if num_segments == 1 or not staged.rows:
        return staged.frame.withColumn("segment", F.lit(0))
    points = staged.frame.withColumn("_point", array_to_vector("profile"))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=num_segments,
        maxIter=30,
        seed=seed,
    )
    return kmeans.fit(points).transform(points).drop("_point")
