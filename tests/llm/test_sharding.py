"""Shards are balanced, co-locate duplicates, and have contiguous slot numbers."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.helpers import limits, external_data_dir, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, by_id, create_documents_df
from tillmark.llm import jobs
from tillmark.llm.sharding import assign_shards, pack_bins, write_shards
from tillmark.sources.tables import create_small_dataframe


def _shard_imbalance(rows, weight_fn):
    """Return the range of the shard loads (max - min) as a fraction of the mean load."""
    loads = np.bincount([row.shard for row in rows], list(map(weight_fn, rows)))
    return np.ptp(loads) / loads.mean()


def _assert_contiguous_slots(rows):
    shard_sizes = sorted(Counter(row.shard for row in rows).items())
    expected = [(shard, slot) for shard, size in shard_sizes for slot in range(size)]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_pack_bins_selects_feasible_bin_with_highest_dot_product():
    capacities = np.array([[0.9, 0.1, 0.1], [0.5, 0.9, 0.1], [0.3, 0.1, 2.0]])
    demands = np.array(
        [[0.1, 0.5, 0.0], [0.1, 0.0, 0.5], [0.3, 0.0, 0.5], [5.0, 9.0, 9.0]]
    )
    assert pack_bins(demands, capacities).tolist() == [1, 2, 0, 0]


def test_partitioned_packing_balances_bytes_tokens_and_rows(spark):
    rng = random.Random(0)
    text_builders = [lambda size: "x " * size, lambda size: "y" * 2 * size]
    texts = [
        f"{n} {rng.choice(text_builders)(int(rng.expovariate(1 / 60)))}"
        for n in range(6000)
    ]
    with limits(spark, broadcast_bytes=0, slice_rows=700):
        rows = assign_shards(
            create_documents_df(spark, texts + ["a short copy"] * 600), 4
        ).collect()
    assert _shard_imbalance(rows, lambda row: row.size) < 0.005
    assert _shard_imbalance(rows, lambda row: len(row.text.split())) < 0.1
    assert _shard_imbalance(rows, lambda row: 1) < 0.15
    assert len({row.shard for row in rows if row.text == "a short copy"}) == 1
    _assert_contiguous_slots(rows)


def test_splits_duplicate_group_larger_than_a_shard(spark):
    texts = [f"text {n:05}" for n in range(2000)] + ["same  text"] * 1100
    rows = assign_shards(create_documents_df(spark, texts), 8).collect()
    assert _shard_imbalance(rows, lambda row: row.size) < 0.01
    _assert_contiguous_slots(rows)


def test_heavily_duplicated_row_gets_contiguous_slots_across_slices(spark):
    rows = [(n, str(n)) for n in range(200)] + [(None, "again")] * 100 + [(7, "7")]
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=20):
        assigned_rows = assign_shards(
            create_small_dataframe(spark, rows, DOCS_SCHEMA), 2
        ).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    _assert_contiguous_slots(assigned_rows)


def test_writes_edge_case_rows_in_slot_order_regardless_of_input_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "x"),
        (None, None),
        (None, None),
        (3, "other"),
    ]
    assigned_df = assign_shards(create_small_dataframe(spark, rows, DOCS_SCHEMA), 3)
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_shards(create_small_dataframe(spark, rows[::-1], DOCS_SCHEMA), 3)
    )
    write_shards(assigned_df, f"{tmp_path}/out")
    written_rows = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        parts = (
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        )
        shard_rows = [row for part in parts for row in part.to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert Counter(written_rows) == Counter(rows)


def test_plan_shards_on_external_dataset(spark):
    data_dir = external_data_dir("sf0.01")
    texts = [
        row.text.encode() for row in by_id(jobs.load(spark, data_dir, "documents"))
    ]
    rows = by_id(jobs.plan_shards(spark, data_dir))
    assert [row[1:4] for row in rows] == [
        (len(t) + 1, zlib.crc32(t), "bytes") for t in texts
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))
    assert (
        _shard_imbalance(rows, lambda row: row.size) < 0.01
        and _shard_imbalance(rows, lambda row: 1) < 0.2
    )
    _assert_contiguous_slots(rows)
