"""Build the co-visit graph, which links merchants paid by the same card within a time window.

For nearly all cards, each payment pairs with a bounded number of later payments. These cards are
hash-partitioned into groups of bounded size, which enumerate and aggregate integer-encoded pairs.
Pairs are never enumerated for a *hot* card. Its history is split into time cells of a few weeks,
and each cell into tiles of bounded size, which count pairs using prefix sums.

Within a tile, two payments with the same timestamp each count as following the other. Pairs are
therefore counted in half units (``halves``): a tied pair is found twice and adds 1 each time,
while any other pair is found once and adds 2.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import MICROS_PER_DAY, epoch_micros
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_row_number
from tillmark.operators.staging import partition_for_fan_out, pin, stage
from tillmark.session import get_shuffle_partitions, get_max_slice_rows

_VISIT = ("tr_id", "tr_merchant", "card_id", "tr_date")
_CELL = ("card_id", "cell")
_SPANS_PER_CELL = 16
_BLOCK_MERCHANTS = 1000
_SLICES_PER_GROUP = 4
_PAIRS_AT_ONCE = 2_000_000


def build_graph_nodes(feed: DataFrame) -> DataFrame:
    """Return each merchant with a dense ``node_id`` and its transaction and distinct card counts."""
    merchants = (
        feed.select(*_VISIT)
        .dropna()
        .distinct()
        .groupBy("tr_merchant")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("card_id").alias("cards")
        )
    )
    nodes = with_row_number(merchants, ["tr_merchant"], "node_id", start=0)
    return nodes.select("tr_merchant", "node_id", "row_count", "cards")


def build_graph_edges(feed: DataFrame, days: int) -> DataFrame:
    """Count the payment pairs (``weight``) and distinct ``cards`` for each pair of merchants."""
    window_micros = days * MICROS_PER_DAY
    visits = feed.select(*_VISIT).dropna()
    visits = visits.withColumn("at", epoch_micros(F.col("tr_date"))).drop("tr_date")
    activity = stage(
        _compute_card_activity(visits, window_micros), payments=F.sum("in_all")
    )
    hot_cards = stage(_filter_hot_cards(activity.frame))
    regular_visits = (
        lookup_join(visits, hot_cards, "card_id", "left_anti")
        if hot_cards.rows
        else visits
    )
    partial_edges = _build_edges_locally(
        regular_visits, window_micros, activity.metrics["payments"] or 0
    )
    if hot_cards.rows:
        pair_counts = _count_pairs(
            lookup_join(visits, hot_cards, "card_id", "left_semi"), window_micros
        )
        hot_card_edges = (
            _sum_weights_by_card(pair_counts)
            .drop("card_id")
            .withColumn("cards", F.lit(1))
        )
        partial_edges = partial_edges.unionByName(hot_card_edges)
    return partial_edges.groupBy("merchant_a", "merchant_b").agg(
        F.sum("weight").alias("weight"), F.sum("cards").alias("cards")
    )


def _floor_to_interval(timestamp: Column, interval: int) -> Column:
    return timestamp - F.pmod(timestamp, F.lit(interval))


def _compute_card_activity(visits: DataFrame, window_micros: int) -> DataFrame:
    """Count each card's rows in total (``in_all``) and in its peak fixed window (``in_one_span``)."""
    return (
        visits.groupBy("card_id", _floor_to_interval(F.col("at"), window_micros))
        .count()
        .groupBy("card_id")
        .agg(F.sum("count").alias("in_all"), F.max("count").alias("in_one_span"))
    )


def _filter_hot_cards(activity: DataFrame) -> DataFrame:
    """Return cards with too many rows for one task, or too many in a window to enumerate pairs."""
    max_rows = get_max_slice_rows(activity.sparkSession)
    is_hot = (F.col("in_all") > max_rows) | (F.col("in_one_span") > max_rows**0.5 / 2)
    return activity.filter(is_hot).select("card_id")


def _sum_weights_by_card(pair_counts: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` per card and unordered pair of distinct merchants."""
    return (
        pair_counts.filter(F.col("merchant") != F.col("partner"))
        .groupBy(
            "card_id",
            F.least("merchant", "partner").alias("merchant_a"),
            F.greatest("merchant", "partner").alias("merchant_b"),
        )
        .agg(F.shiftright(F.sum("halves"), 1).alias("weight"))
    )


def _build_edges_locally(
    visits: DataFrame, window_micros: int, payments: int
) -> DataFrame:
    """Hash cards into groups and pre-aggregate edges per group, so raw pairs are never shuffled."""
    spark = visits.sparkSession
    num_groups = max(
        math.ceil(payments / (_SLICES_PER_GROUP * get_max_slice_rows(spark))), 1
    )
    batch_size = _PAIRS_AT_ONCE
    return (
        visits.withColumn(
            "group", F.pmod(F.xxhash64("card_id"), F.lit(num_groups)).cast("int")
        )
        .repartitionById(min(num_groups, get_shuffle_partitions(spark)), "group")
        .groupBy("group")
        .applyInArrow(
            lambda rows: pa.concat_tables(
                _aggregate_card_edges(rows, window_micros, batch_size)
            ),
            "merchant_a string, merchant_b string, weight bigint, cards bigint",
        )
    )


def _aggregate_card_edges(
    rows: pa.Table, window_micros: int, batch_size: int
) -> Iterator[pa.Table]:
    """Aggregate edges in batches of about ``batch_size`` payment pairs, never splitting a card."""
    merchants = rows["tr_merchant"].unique().sort()
    encoded = rows.append_column("code", pc.index_in(rows["tr_merchant"], merchants))
    visits = encoded.group_by(
        ["card_id", "at", "tr_id", "code"], use_threads=False
    ).aggregate([])
    visits = visits.sort_by([("card_id", "ascending"), ("at", "ascending")])
    cards = visits["card_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    codes = visits["code"].to_numpy()
    pair_counts = _count_following_in_window(cards, visits["at"], window_micros)

    pair_offsets = pair_counts.cumsum() - pair_counts
    card_starts = _find_run_starts(cards)
    batch_starts = card_starts[
        _find_run_starts(pair_offsets[card_starts] // batch_size)
    ]
    shape = len(merchants), len(merchants), len(card_starts)
    for start, end in pairwise([*batch_starts, len(cards)]):
        left_idx = np.repeat(np.arange(start, end), pair_counts[start:end])
        right_idx = (
            left_idx
            + 1
            + np.arange(len(left_idx))
            + pair_offsets[start]
            - pair_offsets[left_idx]
        )
        a = np.minimum(codes[left_idx], codes[right_idx])
        b = np.maximum(codes[left_idx], codes[right_idx])
        keys = np.sort(np.ravel_multi_index((a, b, cards[left_idx]), shape)[a != b])
        edge_keys = keys // len(card_starts)
        edge_starts = _find_run_starts(edge_keys)
        edge_bounds = np.append(edge_starts, len(keys))
        yield pa.table(
            {
                "merchant_a": merchants.take(edge_keys[edge_starts] // len(merchants)),
                "merchant_b": merchants.take(edge_keys[edge_starts] % len(merchants)),
                "weight": np.diff(edge_bounds),
                "cards": np.diff(_find_run_starts(keys).searchsorted(edge_bounds)),
            }
        )


def _count_following_in_window(
    cards: np.ndarray, timestamps: pa.ChunkedArray, window_micros: int
) -> np.ndarray:
    """For each payment, count the same card's subsequent payments within the window.

    The input must be sorted by card and timestamp.
    """
    times = timestamps.to_numpy()
    counts = np.zeros(len(cards), np.int64)
    active_idx, offset = np.arange(len(cards)), 1
    while len(active_idx := active_idx[active_idx + offset < len(cards)]):
        next_idx = active_idx + offset
        active_idx = active_idx[
            (cards[next_idx] == cards[active_idx])
            & (times[next_idx] - times[active_idx] <= window_micros)
        ]
        counts[active_idx] = offset
        offset += 1
    return counts


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _assign_time_cells(visits: DataFrame, window_micros: int) -> DataFrame:
    """Assign each payment to its ``own`` cell, and to the previous one if within a window of it."""
    timestamp = F.col("at")
    cell_micros = window_micros * _SPANS_PER_CELL
    cell_start = _floor_to_interval(timestamp, cell_micros)
    cells = F.when(
        timestamp - cell_start < window_micros,
        F.array(cell_start, cell_start - cell_micros),
    ).otherwise(F.array(cell_start))
    return visits.withColumn("cell", F.explode(cells)).withColumn(
        "own", F.col("cell") == cell_start
    )


def _assign_blocks(cells: DataFrame) -> DataFrame:
    """Count payments per merchant and timestamp, and split each cell into bounded-size ``blocks``.

    Each merchant stays in a single ``block``, unless some merchant in the cell has too many
    distinct timestamps to fit in one.
    """
    max_rows = get_max_slice_rows(cells.sparkSession)
    payment_counts = pin(cells.groupBy(*_CELL, "tr_merchant", "at", "own").count())
    num_salts = F.ceil(F.max("count") / max_rows)
    num_blocks = F.ceil(
        F.greatest(
            F.sum("count") / max_rows, F.count("*") * num_salts / _BLOCK_MERCHANTS
        )
    )
    cell_sizes = (
        payment_counts.groupBy(*_CELL, "tr_merchant")
        .count()
        .groupBy(*_CELL)
        .agg(num_salts.alias("strands"), num_blocks.alias("blocks"))
    )
    salted_hash = F.xxhash64("tr_merchant", F.pmod(F.xxhash64("at"), "strands"))
    return lookup_join(payment_counts, cell_sizes, _CELL).withColumn(
        "block", F.pmod(salted_hash, "blocks")
    )


def _count_pairs(visits: DataFrame, window_micros: int) -> DataFrame:
    """Build a tile for each pair of blocks in a cell, and count the payment pairs between them."""
    tile_keys = (*_CELL, "low", "high")
    tiles = (
        _assign_blocks(_assign_time_cells(visits.distinct(), window_micros))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other", "strands", "blocks")
    )

    def count_tile_pairs(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        card_id, _, low, high = key
        a, b = (
            _Block(rows.filter(pc.equal(rows["block"], block))) for block in (low, high)
        )
        forward = a.reached_by(b, window_micros)
        half_counts = (
            np.triu(forward + forward.T)
            if low == high
            else forward + b.reached_by(a, window_micros).T
        )
        b_idx, a_idx = np.nonzero(half_counts)
        return pa.table(
            {
                "card_id": pa.repeat(card_id, len(a_idx)),
                "merchant": a.names.take(a_idx),
                "partner": b.names.take(b_idx),
                "halves": half_counts[b_idx, a_idx],
            }
        )

    return (
        partition_for_fan_out(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            count_tile_pairs,
            "card_id bigint, merchant string, partner string, halves bigint",
        )
    )


class _Block:
    """One block's payment counts sorted by time, with merchants encoded as indexes into ``names``."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("at")
        self.names = rows["tr_merchant"].unique()
        self.codes = pc.index_in(rows["tr_merchant"], self.names).to_numpy()
        self.at = rows["at"].to_numpy()
        self.counts = rows["count"].to_numpy()
        self.own_counts = self.counts * rows["own"].to_numpy()

    def reached_by(self, later: "_Block", window_micros: int) -> np.ndarray:
        """Count pairs in half units between merchants of ``later`` (rows) and this block (columns).

        Each payment in ``later`` has a lookback window over this block's timestamps. For each
        merchant, the window bounds are recorded in a difference array, whose prefix sum gives the
        weighted number of windows covering each timestamp.
        """
        window_starts = self.at.searchsorted(later.at - window_micros)
        tie_starts = self.at.searchsorted(later.at)
        window_ends = self.at.searchsorted(later.at, "right")
        indices_by_merchant = np.split(
            later.codes.argsort(), np.bincount(later.codes).cumsum()[:-1]
        )
        half_counts = np.zeros((len(later.names), len(self.names)), np.int64)
        for row, indices in zip(half_counts, indices_by_merchant):
            low = window_starts[indices].min()
            high = window_ends[indices].max()
            deltas = np.zeros(high - low + 1, np.int64)
            for bounds, delta in (
                (window_starts, 2),
                (tie_starts, -1),
                (window_ends, -1),
            ):
                np.add.at(deltas, bounds[indices] - low, delta * later.counts[indices])
            np.add.at(
                row,
                self.codes[low:high],
                self.own_counts[low:high] * deltas[:-1].cumsum(),
            )
        return half_counts
