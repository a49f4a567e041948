"""Distributed arithmetic on ``(id, vector)`` tables that may not fit on a single machine.

Work is partitioned into *shards* of bounded size. A join sends each shard a single copy of every
packed vector it needs, and NumPy does the arithmetic within the shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tillmark.functions.vectors import to_column, to_matrix
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import stage
from tillmark.session import get_shuffle_partitions, get_max_slice_rows

# Shard size ranges from a quarter of the maximum rows per slice to four times that maximum.
_SHARD_SIZE_RATIO = 4


def choose_num_shards(spark: SparkSession, entries: int) -> int:
    """Choose a shard count that bounds shard size.

    The count is a multiple of the number of cores, unless that would make shards too small.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_slices = entries / get_max_slice_rows(spark)
    shards_per_core = math.ceil(num_slices / _SHARD_SIZE_RATIO / num_cores)
    return max(min(shards_per_core * num_cores, int(num_slices * _SHARD_SIZE_RATIO)), 1)


def hash_to_shard(num_shards: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a shard id."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_shards)).cast("int")


def repartition_by_shard(
    df: DataFrame, num_shards: int, shard_col: str = "shard"
) -> DataFrame:
    """Repartition rows so that shards are evenly distributed across partitions.

    Columns are re-aliased so that two groupings of the same source can be cogrouped.
    """
    num_partitions = min(num_shards, get_shuffle_partitions(df.sparkSession))
    return df.toDF(*df.columns).repartitionById(num_partitions, shard_col)


def group_by_shard(
    df: DataFrame, num_shards: int, shard_col: str = "shard"
) -> GroupedData:
    """Group rows by shard, with shards evenly distributed across partitions."""
    return repartition_by_shard(df, num_shards, shard_col).groupBy(shard_col)


def cogroup_block_pairs(
    left: DataFrame,
    left_key: Column | str,
    num_left_blocks: int,
    right: DataFrame,
    right_key: str,
    num_right_blocks: int,
) -> PandasCogroupedOps:
    """Hash-partition two tables into blocks and cogroup every pair, as in a block matrix product.

    If ``left`` is already split into blocks, pass its block id ``Column`` as ``left_key`` instead
    of a column name.
    """
    num_tiles = num_left_blocks * num_right_blocks
    first_tile = (
        hash_to_shard(num_left_blocks, left_key)
        if isinstance(left_key, str)
        else left_key
    ) * num_right_blocks
    left_tiles = F.sequence(first_tile, first_tile + num_right_blocks - 1)
    right_tiles = F.sequence(
        hash_to_shard(num_right_blocks, right_key),
        F.lit(num_tiles - 1),
        F.lit(num_right_blocks),
    )
    return group_by_shard(
        left.withColumn("shard", F.explode(left_tiles)), num_tiles
    ).cogroup(
        group_by_shard(right.withColumn("shard", F.explode(right_tiles)), num_tiles)
    )


def merge_weighted_means(
    partial_means: DataFrame, dim: int, num_shards: int
) -> DataFrame:
    """Merge ``(id, weight, vector)`` rows into one weighted mean per id."""
    partial_means = partial_means.select("id", "weight", "vector")
    return _group_by_id_shard(partial_means, num_shards).applyInArrow(
        lambda table: _merged(table, dim), partial_means.schema
    )


class SparseWeightMatrix:
    """A sparse matrix of ``(id, member, weight)`` entries, sharded for repeated use.

    A skewed id with too many members for one shard is salted across several shards. Set ``narrow``
    to skip skew detection when no such id can exist.
    """

    def __init__(self, entries: DataFrame, narrow: bool = False) -> None:
        spark = entries.sparkSession
        staged = stage(entries)
        self.shards = choose_num_shards(spark, staged.rows)
        df = staged.frame
        salt = F.lit(0)
        self._divided = False
        if not narrow and staged.rows > get_max_slice_rows(spark):
            num_salts = F.ceil(
                F.count("*") * _SHARD_SIZE_RATIO / get_max_slice_rows(spark)
            ).alias("pieces")
            skewed_ids = stage(
                df.groupBy("id").agg(num_salts).where(F.col("pieces") > 1)
            )
            if skewed_ids.rows:
                df = lookup_join(df, skewed_ids, "id", "left")
                self._divided = True
                salt = F.pmod("member", F.coalesce("pieces", F.lit(1)))
        self._entries = df.select(
            hash_to_shard(self.shards, "id", salt).alias("shard"),
            "id",
            "member",
            "weight",
        )
        self._needs = self._entries.select(
            "shard", F.col("member").alias("id")
        ).distinct()

    def means(self, vectors: DataFrame, dim: int) -> DataFrame:
        """Return the weighted mean ``vector`` and total ``weight`` of each id's members.

        Members without a vector are ignored; an id with only such members gets zeros.
        """

        def compute_shard_means(entries: pa.Table, members: pa.Table) -> pa.Table:
            row_indices = (
                pc.index_in(entries["member"], members["id"]).fill_null(-1).to_numpy()
            )
            weights = entries["weight"].to_numpy() * (row_indices >= 0)
            return _compute_weighted_means(
                entries["id"], weights, to_matrix(members["vector"], dim), row_indices
            )

        id_type = self._entries.schema["id"].dataType.simpleString()
        shard_vectors = self._needs.join(
            vectors.select("id", "vector").hint("merge"), "id"
        )
        partial_means = (
            group_by_shard(self._entries, self.shards)
            .cogroup(group_by_shard(shard_vectors, self.shards))
            .applyInArrow(
                compute_shard_means, f"id {id_type}, weight double, vector binary"
            )
        )
        return (
            merge_weighted_means(partial_means, dim, self.shards)
            if self._divided
            else partial_means
        )


def build_bag_matrix(
    df: DataFrame, key_col: str, members: Column
) -> SparseWeightMatrix:
    """Build a matrix that gives equal weight to the ids in each key's ``members`` array."""
    entries = df.select(
        F.col(key_col).alias("id"),
        F.explode_outer(members).alias("member"),
        F.lit(1.0).alias("weight"),
    )
    return SparseWeightMatrix(entries, narrow=True)


def compute_gram_matrix(means: DataFrame, dim: int) -> np.ndarray:
    """Return the ``dim`` by ``dim`` sum of ``vector`` outer products, weighted by ``weight``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch["vector"], dim).astype(np.float64)
            total += matrix.T @ (matrix * batch["weight"].to_numpy()[:, None])
        yield pa.record_batch({"cell": np.arange(dim * dim), "value": total.ravel()})

    cells = means.select("weight", "vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cell_sums = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return np.resize(cell_sums["value"].to_numpy(), (dim, dim))


def _group_by_id_shard(df: DataFrame, num_shards: int) -> GroupedData:
    return group_by_shard(
        df.withColumn("home", hash_to_shard(num_shards, "id")), num_shards, "home"
    )


def _merged(table: pa.Table, dim: int) -> pa.Table:
    matrix = to_matrix(table["vector"], dim)
    return _compute_weighted_means(
        table["id"], table["weight"].to_numpy(), matrix, np.arange(len(table))
    )


def _compute_weighted_means(
    ids: pa.ChunkedArray,
    weights: np.ndarray,
    matrix: np.ndarray,
    row_indices: np.ndarray,
) -> pa.Table:
    encoded = ids.combine_chunks().dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    num_groups = len(encoded.dictionary)
    totals, means = compute_group_means(
        group_ids, num_groups, weights, matrix, row_indices
    )
    return pa.table(
        {"id": encoded.dictionary, "weight": totals, "vector": to_column(means)}
    )


def compute_group_means(
    group_ids: np.ndarray,
    num_groups: int,
    weights: np.ndarray,
    matrix: np.ndarray,
    row_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted mean of each of ``num_groups`` groups.

    Entry ``i`` assigns matrix row ``row_indices[i]`` to group ``group_ids[i]``. Groups of the same
    size are computed in one vectorized operation.
    """
    totals = np.bincount(group_ids, weights, num_groups).astype(np.float64)
    nonzero = np.flatnonzero(weights)
    sizes = np.bincount(group_ids[nonzero], minlength=num_groups)
    sorted_entries = nonzero[np.argsort(group_ids[nonzero], kind="stable")]
    offsets = sizes.cumsum() - sizes

    means = np.zeros((num_groups, matrix.shape[1]), np.float32)
    for size in np.unique(sizes[sizes > 0]):
        batch_groups = np.flatnonzero(sizes == size)
        entries = sorted_entries[offsets[batch_groups, None] + np.arange(size)]
        normalized_weights = (weights[entries] / totals[batch_groups, None]).astype(
            np.float32
        )
        means[batch_groups] = np.einsum(
            "ie,ied->id", normalized_weights, matrix[row_indices[entries]]
        )
    return totals, means
