"""Cluster near-duplicate texts by SimHash fingerprints (Charikar, 2002).

Similar fingerprints are found using the pigeonring principle (Qin and Xiao, 2018). Split the bits
into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``k`` consecutive segments differs in at most
``k * d / (d + 1)`` bits. A chain of length one must match exactly, so it serves as the bucket key
for the shuffle. Longer chains prune a bucket's candidates before the full Hamming distance is
computed.

Oversized buckets are never compared pairwise. They are split recursively, using a shorter ring of
the bits in which their members vary, until all buckets are small. This loses no edges, regardless
of cluster size or density.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import Texts, map_texts, align_batches_to_groups
from tillmark.llm.clusters import find_component_roots, min_value_per_component
from tillmark.llm.columns import AliasedTable
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import pin, stage

_HASH_BATCH_SIZE = 60_000
_BIT_MASKS = np.left_shift(1, np.arange(64, dtype=np.int64))


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_rows: int = 512
    """Larger buckets are split. This affects the query plan but not the result."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "a shingle needs a word, and a distance lies between 0 and 63"
            )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than the
    shingle size is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        width = min(settings.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(settings.seed))
        bit_votes = np.zeros(64, np.int64)
        while block := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
        return np.packbits(bit_votes > 0).tobytes()

    def hash_batch(texts: Texts) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts)), ">i8").astype(np.int64)
        )

    return map_texts(hash_batch, "long", text)


def cluster_by_simhash(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are connected components. Texts are never truncated. Null and empty texts share
    fingerprint 0, which is matched like any other. Duplicate rows are preserved. Null ids sort
    last, so ``component_id`` is null only if every id in the cluster is null. No other column is
    read or returned.
    """
    clustered_df = _with_representatives(
        docs.select(id_col, text_col).toDF("id", "text"), settings
    )
    component_id = F.coalesce("winner.id", "id").alias("component_id")
    return clustered_df.select(F.col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the smallest id from each ``cluster_by_simhash`` cluster, unchanged.

    Exactly one row is kept even if ids are null or duplicated: ties are broken by text hash, and
    an arbitrary row is kept among those with the same id and text.
    """
    table = AliasedTable(docs, id=id_col, text=text_col)
    key_cols = ["id", "text_hash"]
    clustered_df = _with_representatives(table.rows, settings).filter(
        F.col("winner").isNotNull()
    )
    key_counts_df = clustered_df.groupBy(
        *key_cols, (F.col("winner") == _rank_key()).alias("stays")
    ).count()
    duplicate_keys = stage(
        key_counts_df.filter(~F.col("stays") | (F.col("count") > 1)),
        repeated=F.bool_or("stays"),
    )
    hashed_df = table.rows.withColumn("text_hash", F.xxhash64("text"))
    join_on_keys = partial(
        lookup_join, hashed_df, keys=key_cols, null_safe=True, key_counts=F.col("count")
    )
    deduped_df = join_on_keys(duplicate_keys, how="left_anti")
    if duplicate_keys.metrics["repeated"]:
        exact_duplicates_df = join_on_keys(
            duplicate_keys.frame.filter("stays"), how="left_semi"
        )
        deduped_df = deduped_df.unionByName(
            exact_duplicates_df.dropDuplicates(key_cols)
        )
    return table.restore(deduped_df)


def find_near_duplicate_edges(
    nodes_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    num_segments = settings.max_distance + 1
    initial_ring = [
        int(np.bitwise_or.reduce(_BIT_MASKS[start::num_segments]))
        for start in range(num_segments)
    ]
    pending_df = nodes_df.select(
        "node", F.lit(initial_ring).cast("array<long>").alias("ring")
    )
    small_bucket_dfs = []
    while True:
        postings_df = _build_postings(pending_df, num_segments)
        oversized = stage(
            _find_oversized_buckets(postings_df, num_segments, settings.bucket_rows)
        )
        if not oversized.rows:
            break
        join_oversized = partial(
            lookup_join, postings_df, oversized, "bucket", key_counts=F.col("size")
        )
        small_bucket_dfs.append(join_oversized("left_anti"))
        pending_df = pin(join_oversized("inner").select("node", "ring").distinct())

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, ["bucket"]):
            yield _link_buckets(batch, offsets, settings.max_distance)

    buckets_df = reduce(
        DataFrame.unionByName, small_bucket_dfs, postings_df
    ).repartition("bucket")
    # Use a total order so that a retried task emits exactly the same edges.
    return buckets_df.sortWithinPartitions("bucket", "node").mapInArrow(
        generate_edges, "a long, b long"
    )


def _rank_key() -> Column:
    return F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")


def _with_representatives(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's fingerprint and cluster representative (``winner``, null for singletons)."""
    text_hash = F.xxhash64("text").alias("text_hash")
    hashed_df = pin(
        docs.select("id", text_hash, fingerprint("text", settings).alias("fingerprint"))
    )
    nodes_df = pin(
        hashed_df.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(_rank_key()).alias("value"), F.count("*").alias("copies")
        )
    )
    components_df = nodes_df.join(
        min_value_per_component(
            nodes_df, find_near_duplicate_edges(nodes_df, settings)
        ),
        "node",
        "left",
    )
    representative = F.coalesce("smallest", F.when(F.col("copies") > 1, F.col("value")))
    representatives_df = components_df.select(
        F.col("node").alias("fingerprint"), representative.alias("winner")
    )
    return lookup_join(
        hashed_df,
        representatives_df.filter(F.col("winner").isNotNull()),
        "fingerprint",
        "left",
    )


def _build_postings(nodes_df: DataFrame, num_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per rotation of its ring, and add the bucket key."""
    doubled_ring = F.concat("ring", "ring")
    rotations = F.array(
        *(
            F.slice(doubled_ring, start + 1, num_segments)
            for start in range(num_segments)
        )
    )
    chains_df = nodes_df.select("node", F.explode(rotations).alias("chain"))
    key_bits = F.col("node")
    for i in range(1, num_segments):
        key_bits = key_bits.bitwiseAND(F.bitwise_not(F.col("chain")[i]))
    return chains_df.withColumn("bucket", F.xxhash64("chain", key_bits))


def _find_oversized_buckets(
    postings_df: DataFrame, num_segments: int, max_bucket_rows: int
) -> DataFrame:
    """Return the oversized buckets, each with a new ring of the bits in which its members vary."""
    varying_mask = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
    sizes_df = postings_df.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_mask
    )
    oversized_df = sizes_df.filter(
        (F.col("size") > max_bucket_rows) & (F.bit_count("varying") >= num_segments)
    )
    bit_masks = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(
        bit_masks, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_segment_mask(segment_id: Column) -> Column:
        segment_bits = F.filter(
            varying_bits, lambda _, i: i % num_segments == segment_id
        )
        return F.aggregate(
            segment_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    ring = F.transform(
        F.sequence(F.lit(0), F.lit(num_segments - 1)), build_segment_mask
    )
    return oversized_df.select("bucket", "size", ring.alias("ring"))


def _link_buckets(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare pairs within each bucket and return edges from nodes to their component roots.

    Vectorized across buckets: each iteration compares every row with the one ``gap`` rows ahead.
    """
    num_segments = max_distance + 1
    nodes = batch["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    segment_masks = (
        batch["chain"].flatten().to_numpy().view(np.uint64).reshape(-1, num_segments)
    )
    chain_masks = np.bitwise_or.accumulate(segment_masks.T)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))

    active = np.arange(len(batch))
    left, right = [active[:0]], [active[:0]]
    for gap in range(1, np.diff(offsets).max()):
        active = active[active + gap < bucket_ends[active]]
        candidates = active
        diff_bits = fingerprints[active] ^ fingerprints[active + gap]
        for length in range(2, num_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[length - 1][candidates]
            )
            within_bound = chain_distance <= length * max_distance // num_segments
            candidates = candidates[within_bound]
            diff_bits = diff_bits[within_bound]
        left.append(candidates[np.bitwise_count(diff_bits) <= max_distance])
        right.append(left[-1] + gap)

    roots = nodes[
        find_component_roots(len(batch), np.concatenate(left), np.concatenate(right))
    ]
    return pa.record_batch([nodes[roots != nodes], roots[roots != nodes]], ["a", "b"])
