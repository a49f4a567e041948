"""Assign documents to shards that are balanced by bytes, tokens and rows.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Identical texts
form a group, whose three loads are normalized by the target shard capacity. Among the shards with
enough byte capacity, each group goes to the one whose remaining capacity has the highest dot
product with those loads.

The heuristic is sequential, so the work is split into independently packed partitions (*lanes*).
The heavy groups, whose number is bounded, are packed first in a single lane. The rest are
hash-partitioned into lanes of bounded size, each filling its own portion of the remaining capacity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.columns import AliasedTable, word_count
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_running_totals
from tillmark.operators.staging import pin, stage
from tillmark.session import get_max_slice_rows

LOAD_COLUMNS = ("bytes", "tokens", "rows")

# A group is heavy if any of its loads is at least this fraction of a shard's capacity.
_HEAVY_LOAD_FRACTION = 1 / 256

# Number of largest-to-smallest passes per lane, so that groups of every size remain available to
# even out an imbalanced shard. Groups that are too large for a single pass are placed first.
_NUM_SWEEPS = 16

_CHUNKS_PER_SHARD = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    split_threshold_rows: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (zero-based position in the shard).

    Shards are balanced by size first, then by tokens and rows as far as possible. Token counts come
    from ``tokens_col`` and default to word counts. Identical texts go to the same shard, unless
    their group exceeds both ``split_threshold_rows`` rows and a shard's byte capacity. A single
    text is never split. Null texts form one group and empty texts another; each such text has size
    1 and no tokens.

    Slots are ordered by a hash of id and text, so the result does not depend on input order. Rows
    with the same id and text, including null ids, get consecutive slots. Texts are shuffled once,
    by that hash, and not at all if the caller does not select them.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tokens = F.col(tokens_col) if tokens_col else word_count(text_col)
    table = AliasedTable(
        docs, id=id_col, text=text_col, tokens=F.greatest(tokens, F.lit(0))
    )
    digest = F.coalesce(F.md5("text"), F.lit(""))
    keyed_df = table.rows.withColumn("group", F.unhex(digest)).withColumns(
        {
            "key": F.unhex(
                F.md5(F.concat_ws(" ", F.hex("group"), F.col("id").cast("string")))
            ),
            "size": F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 1,
        }
    )
    loads_df = keyed_df.withColumns({"bytes": F.col("size"), "rows": F.lit(1)})
    totals = {load: F.sum(load) for load in LOAD_COLUMNS}
    key_loads = stage(
        _sum_loads(loads_df, "group", "key"), most_repeats=F.max("rows"), **totals
    )
    capacity = np.array(
        [float(key_loads.metrics[load] or 1) / num_shards for load in LOAD_COLUMNS]
    )

    chunks_df = _with_chunk_ids(key_loads.frame, capacity[0], split_threshold_rows)
    assignments_df = _assign_chunks_to_shards(
        _sum_loads(chunks_df, "group", "piece"), capacity, num_shards
    )
    key_shards_df = lookup_join(chunks_df, assignments_df, ["group", "piece"]).select(
        "key", "shard", "rows"
    )
    offsets_df = with_running_totals(
        key_shards_df, ["key"], ["shard"], slots=F.col("rows")
    )
    joined_df = _with_duplicate_index(
        keyed_df, offsets_df, key_loads.metrics["most_repeats"] or 0
    )
    slot = F.col("slots_before") + F.col("repeats_before")
    return table.restore(joined_df, "size", "shard", slot=slot)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to a directory that must not exist yet.

    Each shard gets a ``shard=N`` partition directory; reading its files in filename order yields
    its rows in slot order. A large shard is written by multiple tasks.
    """
    partitioned_df = assigned_df.repartitionByRange("shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def pack_bins(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``loads`` to a bin. The first dimension is a hard limit.

    An item that fits nowhere goes to the bin with the most free capacity in that dimension. Ties go
    to the first bin.
    """
    free_capacity = free_capacity.copy()
    bins = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        fits = free_capacity[:, 0] >= load[0]
        scores = (
            np.where(fits, free_capacity @ load, -np.inf)
            if fits.any()
            else free_capacity[:, 0]
        )
        bins[i] = scores.argmax()
        free_capacity[bins[i]] -= load
    return bins


def _sum_loads(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(load).cast("long").alias(load) for load in LOAD_COLUMNS)
    )


def _with_duplicate_index(
    df: DataFrame, offsets_df: DataFrame, max_key_count: int
) -> DataFrame:
    """Join each row to its key's slot offset and add ``repeats_before``, its index within the key.

    Skewed keys with too many rows for a single task are numbered in slices.
    """

    def index_with_window(unskewed_df: DataFrame) -> DataFrame:
        row_index = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
        return unskewed_df.join(offsets_df, "key").withColumn(
            "repeats_before", row_index
        )

    if max_key_count <= get_max_slice_rows(df.sparkSession):
        return index_with_window(df)
    skewed_keys = stage(
        offsets_df.filter(F.col("rows") > get_max_slice_rows(df.sparkSession))
    )
    join_skewed = partial(lookup_join, df, skewed_keys, "key", key_counts=F.col("rows"))
    skewed_df = pin(
        join_skewed("inner").withColumn("number", F.monotonically_increasing_id())
    )
    indexed_df = with_running_totals(skewed_df, ["number"], ["key"], repeats=F.lit(1))
    return index_with_window(join_skewed("left_anti")).unionByName(
        indexed_df, allowMissingColumns=True
    )


def _with_chunk_ids(
    key_loads_df: DataFrame, shard_bytes: float, split_threshold_rows: int
) -> DataFrame:
    """Add ``piece``, each key's chunk id within its group. Most groups are a single chunk."""
    is_oversized = (F.col("bytes") > shard_bytes) & (
        F.col("rows") > split_threshold_rows
    )
    num_chunks = F.ceil(F.col("bytes") / shard_bytes * _CHUNKS_PER_SHARD).alias(
        "pieces"
    )
    oversized_df = (
        _sum_loads(key_loads_df, "group")
        .filter(is_oversized)
        .select("group", num_chunks)
    )
    chunk_id = F.pmod(F.xxhash64("key"), F.coalesce("pieces", F.lit(1)))
    return lookup_join(key_loads_df, oversized_df, "group", "left").withColumn(
        "piece", chunk_id
    )


def _assign_chunks_to_shards(
    chunks_df: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Assign a ``shard`` to each ``group`` and ``piece``."""
    load_fraction = F.greatest(
        *(F.col(load) / float(target) for load, target in zip(LOAD_COLUMNS, capacity))
    )
    staged = stage(chunks_df.withColumn("heavy", load_fraction >= _HEAVY_LOAD_FRACTION))
    free_capacity = np.ones((num_shards, len(LOAD_COLUMNS)))
    heavy_df = pin(
        _pack_lanes(
            staged.frame.filter("heavy"), F.lit(0), capacity, free_capacity, light=False
        )
    )
    for usage in _sum_loads(heavy_df, "shard").toArrow().to_pylist():
        free_capacity[usage["shard"]] -= [
            usage[load] for load in LOAD_COLUMNS
        ] / capacity

    rows_per_lane = max(
        get_max_slice_rows(chunks_df.sparkSession), num_shards * _NUM_SWEEPS * 2
    )
    lane_id = F.pmod(
        F.xxhash64("group", "piece"), F.lit(staged.rows // rows_per_lane + 1)
    )
    light_df = _pack_lanes(
        staged.frame.filter("not heavy"), lane_id, capacity, free_capacity, light=True
    )
    return heavy_df.unionByName(light_df).drop(*LOAD_COLUMNS)


def _pack_lanes(
    chunks_df: DataFrame,
    lane_id: Column,
    capacity: np.ndarray,
    free_capacity: np.ndarray,
    light: bool,
) -> DataFrame:
    def pack_lane(key: tuple, chunks: pa.Table) -> pa.Table:
        chunks = chunks.drop_columns("lane").sort_by(
            [(name, "ascending") for name in key_cols]
        )
        loads = (
            np.column_stack([chunks[load].to_numpy() for load in LOAD_COLUMNS])
            / capacity
        )
        order = _placement_order(loads)
        lane_capacity = free_capacity
        if light:
            usable = free_capacity.clip(min=0) * (free_capacity[:, :1] > 0)
            lane_capacity = (
                usable * loads.sum(axis=0) / usable.sum(axis=0).clip(min=1e-12)
            )
        # Rotate the tie-breaking order per lane so that small imbalances do not accumulate.
        shard_order = np.roll(
            np.arange(len(free_capacity), dtype=np.int32), -key[0].as_py()
        )
        shard_ids = shard_order[pack_bins(loads[order], lane_capacity[shard_order])]
        return chunks.take(order).append_column("shard", pa.array(shard_ids))

    key_cols = ("group", "piece")
    loads_df = chunks_df.select(*key_cols, *LOAD_COLUMNS)
    output_schema = loads_df.withColumn("shard", F.lit(None).cast("int")).schema
    return (
        loads_df.withColumn("lane", lane_id)
        .groupBy("lane")
        .applyInArrow(pack_lane, output_schema)
    )


def _placement_order(loads: np.ndarray) -> np.ndarray:
    """Return the packing order: large groups first, then the rest in largest-to-smallest passes."""
    by_size = np.argsort(-loads.sum(axis=1), kind="stable")
    is_large = loads[by_size].max(axis=1) > 1 / _NUM_SWEEPS
    sweeps = (by_size[~is_large][start::_NUM_SWEEPS] for start in range(_NUM_SWEEPS))
    return np.concatenate([by_size[is_large], *sweeps])
