"""Compute mean vectors of feature bags in the partitions that hold the feature vectors.

A line has far more features than means, so the means are shuffled instead of the vectors. Vectors
are split column-wise into *bands* of a few dimensions (Ordentlich et al., 2016), and shards of
lines form groups of bounded size. A *tile* holds one band of the vectors used by one group, and
stays in the same partition across steps. Groups exchange one sum per feature to keep their
replicas in sync.

That exchange costs as much as the means of millions of lines. As the line count grows, tile size
is therefore limited first by narrowing the bands, and only then by adding groups.

Tiles are pair RDDs, which preserve their partitioning through Python code and can therefore be
combined again without a shuffle.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillmark.functions.vectors import random_matrix, to_matrix
from tillmark.models.shards import group_by_shard, compute_group_means
from tillmark.operators.joins import UNIQUE, lookup_join
from tillmark.operators.staging import StagedDataFrame, pin, stage

_BAND_WIDTH = 16
_SHARDS_AT_FULL_WIDTH = 64
_SHARDS_PER_GROUP = 256
_STEPS_PER_CHECKPOINT = 10
_MERGED_AT_ONCE = 64


class _FeatureBags(NamedTuple):
    """A shard's lines, stored as per-line feature counts and feature indices into ``ids``."""

    shard: int
    ids: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class _CompressedFeatureBags(NamedTuple):
    """Compressed ``_FeatureBags`` with delta-encoded ids, as sent to and stored by every band."""

    shard: int
    gaps: bytes
    places: bytes
    sizes: bytes

    @property
    def ids(self) -> np.ndarray:
        return _decompress_ints(self.gaps, 8).cumsum()

    def opened(self) -> _FeatureBags:
        return _FeatureBags(
            self.shard,
            self.ids,
            _decompress_ints(self.places, 4),
            _decompress_ints(self.sizes, 4),
        )


class _VectorBand(NamedTuple):
    """One band of the vectors for a set of features."""

    ids: np.ndarray
    matrix: np.ndarray


class _UpdateBand(NamedTuple):
    """One band of a shard's output from ``build_weighted_updates``."""

    shard: int
    block: bytes


class _Part(NamedTuple):
    """A tile's values for a set of features, with one matrix row per feature."""

    tile: int
    ids: np.ndarray
    matrix: np.ndarray

    def dealt(self, num_partitions: int) -> Iterator[tuple[int, "_Part"]]:
        partition_ids = self.ids % num_partitions
        ends = np.bincount(partition_ids, minlength=num_partitions).cumsum()
        for partition, rows in enumerate(
            np.split(partition_ids.argsort(kind="stable"), ends[:-1])
        ):
            if len(rows):
                yield partition, _Part(self.tile, self.ids[rows], self.matrix[rows])


_ValuesByType = dict[type, list]


class BandedVectors:
    """Vectors for the ``features`` of materialized lines, partitioned by group and band.

    Each line has a ``shard`` and a unique ``line``. Vectors are loaded from a table of ``id`` and
    ``vector`` or, given a seed, initialized to match ``random_vector``. Within a block, a shard's
    lines are ordered by ``line``.
    """

    def __init__(
        self, lines: DataFrame, num_shards: int, dim: int, start: DataFrame | int
    ) -> None:
        self._spark = lines.sparkSession
        self._shards = num_shards
        self._dim = dim
        self._groups = math.ceil(num_shards / _SHARDS_PER_GROUP)
        self.bands = _split_into_bands(dim, math.ceil(num_shards / self._groups))
        num_groups = self._groups
        num_bands = len(self.bands)
        self._tiles = num_groups * num_bands
        self._steps = 0

        def replicate_to_tiles(row: Row) -> list[tuple[int, _CompressedFeatureBags]]:
            bags = _CompressedFeatureBags(*row)
            return [
                (row.shard % num_groups * num_bands + band, bags)
                for band in range(num_bands)
            ]

        encoded = group_by_shard(
            lines.select("shard", "line", "features"), num_shards
        ).applyInArrow(
            _encode_shard, "shard int, gaps binary, places binary, sizes binary"
        )
        self._bags = encoded.rdd.flatMap(replicate_to_tiles).partitionBy(self._tiles)

        group = (F.col("shard") % num_groups).alias("group")
        required_ids = lines.select(group, F.explode("features").alias("id")).distinct()
        if isinstance(start, DataFrame):
            self._vectors = self._started(
                _distribute_to_groups(
                    start.select("id", "vector"), stage(required_ids), num_groups
                ),
                lambda batch, band: to_matrix(batch["vector"], dim)[:, band],
                lambda block, band: np.frombuffer(block, "<f4").reshape(
                    -1, band.stop - band.start
                ),
            )
        else:
            self._vectors = self._started(
                required_ids.withColumn("hash", F.xxhash64(F.lit(start), "id")),
                lambda batch, _: batch["hash"].to_numpy(),
                lambda block, band: random_matrix(np.frombuffer(block, np.int64), band),
            )

    def means(self) -> DataFrame:
        """Return a ``block`` of per-line mean vectors for each ``shard`` and ``band``.

        Features without a vector are ignored; a line with only such features gets a zero vector.
        """
        bands = self.bands

        def compute_tile_means(
            tile: int, held: _ValuesByType
        ) -> Iterator[tuple[int, int, bytes]]:
            band = bands[tile % len(bands)]
            empty_band = _VectorBand(
                np.zeros(0, np.int64), np.zeros((0, band.stop - band.start))
            )
            ids, matrix = (held[_VectorBand] or [empty_band])[0]
            for bags in map(
                _CompressedFeatureBags.opened, held[_CompressedFeatureBags]
            ):
                rows = ids.searchsorted(bags.ids)
                has_vector = (ids.searchsorted(bags.ids, "right") - rows)[bags.places]
                _, means = compute_group_means(
                    bags.owners(),
                    len(bags.sizes),
                    has_vector,
                    matrix,
                    rows[bags.places],
                )
                yield bags.shard, tile % len(bands), means.tobytes()

        blocks = _apply_per_key(
            self._bags + self._vectors, self._tiles, compute_tile_means
        )
        return self._spark.createDataFrame(blocks, "shard int, band int, block binary")

    def move(self, updates: DataFrame, inertia: float) -> None:
        """Add to each feature's vector the weighted mean of its lines' updates.

        ``updates`` is the output of ``build_weighted_updates`` plus a ``shard`` column. ``inertia``
        is the weight of a zero update, which damps the step. Every feature must have a vector.
        """
        num_groups = self._groups
        num_bands = len(self.bands)
        by_tile = updates.rdd.map(
            lambda row: (
                row.shard % num_groups * num_bands + row.band,
                _UpdateBand(row.shard, row.block),
            )
        ).partitionBy(self._tiles)
        sums = _apply_per_key(
            self._bags + by_tile, self._tiles, _sum_group_updates, same_keys=True
        )
        if num_groups > 1:
            partials = sums.values().flatMap(
                lambda tile_sums: (
                    (bucket * num_bands + tile_sums.tile % num_bands, part)
                    for bucket, part in tile_sums.dealt(num_groups)
                )
            )
            sums = _apply_per_key(partials, self._tiles, _merge_group_sums).partitionBy(
                self._tiles
            )

        def apply_updates(
            tile: int, held: _ValuesByType
        ) -> Iterator[tuple[int, _VectorBand]]:
            ((ids, matrix),) = held[_VectorBand]
            matrix = np.require(matrix, requirements="W")
            for _, part_ids, totals in held[_Part]:
                matrix[ids.searchsorted(part_ids)] += totals[:, :-1] / (
                    totals[:, -1:] + inertia
                )
            yield tile, _VectorBand(ids, matrix)

        updated = _apply_per_key(
            self._vectors + sums, self._tiles, apply_updates, same_keys=True
        )
        updated.persist(StorageLevel.MEMORY_AND_DISK)
        self._steps += 1
        if self._steps % _STEPS_PER_CHECKPOINT == 0:
            updated.checkpoint()
        updated.count()
        self._vectors.unpersist()
        self._vectors = updated

    def finish(self) -> DataFrame:
        """Materialize the full vectors as rows of ``id`` and ``vector``; unpersist the tiles."""
        dim = self._dim
        bands = self.bands
        num_partitions = self._shards

        def assemble_vectors(
            _: int, held: _ValuesByType
        ) -> Iterable[tuple[int, bytes]]:
            ids = _union_ids(held[_Part])
            full_vectors = np.zeros((len(ids), dim), "<f4")
            for tile, part_ids, matrix in held[_Part]:
                full_vectors[ids.searchsorted(part_ids), bands[tile % len(bands)]] = (
                    matrix
                )
            return zip(ids.tolist(), map(np.ndarray.tobytes, full_vectors))

        parts = self._vectors.flatMap(
            lambda tile: _Part(tile[0], *tile[1]).dealt(num_partitions)
        )
        rows = _apply_per_key(parts, num_partitions, assemble_vectors)
        schema = "id bigint, vector binary"
        vectors_df = pin(self._spark.createDataFrame(rows, schema, verifySchema=False))
        self._vectors.unpersist()
        return vectors_df

    def _started(
        self,
        group_features: DataFrame,
        encode_band: Callable[[pa.RecordBatch, slice], np.ndarray],
        decode_band: Callable[[bytes, slice], np.ndarray],
    ) -> RDD:
        """Initialize each tile with its band of the vectors that its group requires."""
        bands = self.bands

        def split_by_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in batch["group"].unique().to_pylist():
                    rows = batch.filter(pc.equal(batch["group"], group))
                    yield pa.record_batch(
                        {
                            "tile": group * len(bands) + np.arange(len(bands)),
                            "ids": [rows["id"].to_numpy().tobytes()] * len(bands),
                            "block": [
                                encode_band(rows, band).tobytes() for band in bands
                            ],
                        }
                    )

        def build_tile(
            tile: int, held: _ValuesByType
        ) -> Iterator[tuple[int, _VectorBand]]:
            band = bands[tile % len(bands)]
            ids = np.concatenate(
                [np.frombuffer(id_bytes, np.int64) for id_bytes, _ in held[tuple]]
            )
            matrix = np.concatenate(
                [decode_band(block, band) for _, block in held[tuple]]
            )
            order = ids.argsort()
            yield tile, _VectorBand(ids[order], matrix[order])

        blocks = group_features.mapInArrow(
            split_by_tile, "tile bigint, ids binary, block binary"
        )
        by_tile = blocks.rdd.map(lambda row: (row.tile, (row.ids, row.block)))
        return _apply_per_key(by_tile, self._tiles, build_tile, same_keys=True)


def _distribute_to_groups(
    vectors: DataFrame, required_ids: StagedDataFrame, num_groups: int
) -> DataFrame:
    """Pair each vector with every ``group`` that uses it, without shuffling vectors if possible.

    If there is only one group and it requires a large share of the vectors, it receives them all.
    """
    if (
        num_groups == 1
        and not required_ids.is_small
        and vectors.count() <= 2 * required_ids.rows
    ):
        return vectors.withColumn("group", F.lit(0))
    return lookup_join(vectors, required_ids, "id", key_counts=UNIQUE)


def assemble_means(blocks: pa.Table, lines: int) -> np.ndarray:
    """Combine one shard's ``BandedVectors.means`` blocks into a matrix with one row per line."""
    sorted_blocks = blocks.sort_by("band")["block"].to_pylist()
    return np.hstack(
        [np.frombuffer(block, "<f4").reshape(lines, -1) for block in sorted_blocks]
    )


def build_weighted_updates(
    updates: np.ndarray, weights: np.ndarray, bands: list[slice]
) -> pa.Table:
    """Build a ``block`` per ``band`` with each line's weighted update followed by its weight."""
    blocks = [
        np.column_stack([updates[:, band] * weights[:, None], weights])
        .astype("<f4")
        .tobytes()
        for band in bands
    ]
    return pa.table({"band": np.arange(len(blocks), dtype=np.int32), "block": blocks})


def _split_into_bands(dim: int, num_shards: int) -> list[slice]:
    """Split ``dim`` dimensions into bands, which narrow as the group's shard count grows."""
    count = min(
        math.ceil(dim / _BAND_WIDTH * max(num_shards / _SHARDS_AT_FULL_WIDTH, 1)), dim
    )
    return [
        slice(*bounds)
        for bounds in pairwise(dim * n // count for n in range(count + 1))
    ]


def _encode_shard(lines: pa.Table) -> pa.Table:
    features = lines.sort_by("line")["features"].combine_chunks()
    ids, indices = np.unique(features.flatten().to_numpy(), return_inverse=True)
    sizes = features.value_lengths().fill_null(0).to_numpy()
    fields = {
        "gaps": (np.diff(ids, prepend=0), 8),
        "places": (indices, 4),
        "sizes": (sizes, 4),
    }
    compressed = {name: [_compress_ints(*field)] for name, field in fields.items()}
    return pa.table({"shard": lines["shard"][:1], **compressed})


def _compress_ints(values: np.ndarray, width: int) -> bytes:
    """Compress ``width``-byte integers, byte-shuffled so mostly zero high bytes are contiguous."""
    planes = values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T
    return zlib.compress(planes.tobytes(), 1)


def _decompress_ints(block: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(block), np.uint8).reshape(width, -1)
    return np.stack(planes, axis=1).view(f"<i{width}").ravel()


def _apply_per_key(
    pairs: RDD,
    keys: int,
    func: Callable[[int, _ValuesByType], Iterable],
    same_keys: bool = False,
) -> RDD:
    """Call ``func`` on each key's values, grouped by type, with one task per key below ``keys``."""

    def process_partition(records: Iterable[tuple[int, Any]]) -> Iterator:
        values_by_key: dict[int, _ValuesByType] = defaultdict(lambda: defaultdict(list))
        for key, value in records:
            values_by_key[key][type(value)].append(value)
        for key, values in values_by_key.items():
            yield from func(key, values)

    return pairs.partitionBy(keys).mapPartitions(
        process_partition, preservesPartitioning=same_keys
    )


def _sum_group_updates(tile: int, held: _ValuesByType) -> Iterator[tuple[int, _Part]]:
    """Sum the weighted updates and the weights per feature over one group's lines."""
    ids = _union_ids(held[_CompressedFeatureBags])
    blocks = dict(held[_UpdateBand])
    sums = None
    for bags in map(
        _CompressedFeatureBags.opened,
        sorted(held[_CompressedFeatureBags], key=lambda bags: bags.shard),
    ):
        updates = np.frombuffer(blocks[bags.shard], "<f4").reshape(len(bags.sizes), -1)
        if sums is None:
            sums = np.zeros((len(ids), updates.shape[1]), np.float32)
        line_idx, feature_idx = bags.owners(), bags.places.astype(np.intp)
        sums[ids.searchsorted(bags.ids)] += np.transpose(
            [
                np.bincount(feature_idx, column[line_idx], len(bags.ids))
                for column in updates.T
            ]
        )
    if len(ids):
        yield tile, _Part(tile, ids, sums)


def _merge_group_sums(_: int, held: _ValuesByType) -> Iterator[tuple[int, _Part]]:
    """Merge partial sums across groups and send each group the totals for its features."""
    parts = sorted(held[_Part], key=lambda part: part.tile)
    ids = _union_ids(parts)
    totals = np.zeros((len(ids), parts[0].matrix.shape[1]), np.float32)
    for _, part_ids, sums in parts:
        totals[ids.searchsorted(part_ids)] += sums
    for tile, part_ids, _ in parts:
        yield tile, _Part(tile, part_ids, totals[ids.searchsorted(part_ids)])


def _union_ids(items: list[_CompressedFeatureBags] | list[_Part]) -> np.ndarray:
    ids = np.zeros(0, np.int64)
    for i in range(0, len(items), _MERGED_AT_ONCE):
        ids = np.concatenate(
            [ids, *(item.ids for item in items[i : i + _MERGED_AT_ONCE])]
        )
        ids.sort()
        ids = np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])
    return ids
