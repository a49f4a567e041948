"""Count byte n-grams over a corpus and compute code lengths under back-off models.

An n-gram of up to seven bytes is packed into one integer, with its last byte least significant.
Its context is therefore ``gram >> 8``, and its suffixes are its low-order bytes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import Texts, batch_bounds
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import StagedDataFrame, stage

MAX_NGRAM_LENGTH = 7

# Two bytes that never occur in UTF-8 serve as padding: 0xFF precedes the start of a text, and 0xFE
# replaces context bytes that were truncated to limit model size.
_TRUNCATION_PADDING = int.from_bytes(b"\xfe" * MAX_NGRAM_LENGTH)


def suffix_mask(length: int) -> int:
    """Return a bitmask that selects the last ``length`` bytes of an n-gram."""
    return (1 << 8 * length) - 1


@dataclass(frozen=True)
class Table:
    """A lookup table mapping sorted keys to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def tally(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "Table":
        """Count the occurrences of each key, or sum its ``weights`` if given."""
        if weights is None:
            return cls(*np.unique(keys, return_counts=True))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(
            unique_keys,
            np.bincount(inverse, weights, len(unique_keys)).astype(weights.dtype),
        )

    @classmethod
    def total(cls, tables: Sequence["Table"]) -> "Table":
        """Merge count tables, summing values by key."""
        empty = np.zeros(0, np.int64)
        keys = np.concatenate([empty, *(table.keys for table in tables)])
        return cls.tally(
            keys, np.concatenate([empty, *(table.values for table in tables)])
        )

    def get(self, query_keys: np.ndarray, default: float = 0.0) -> np.ndarray:
        """Look up the value for each key, returning ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(query_keys.shape, default)
        indices = np.searchsorted(self.keys, query_keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


@dataclass(frozen=True)
class BackoffModel:
    """A next-byte back-off model with one level per context length.

    Each level stores the cost in bits of each known n-gram and of escaping from each context to
    the next shorter one. Below the first level, bytes are uniformly distributed.
    """

    levels: tuple[tuple[Table, Table], ...] = ()

    def extended(self, chances: Table, escapes: Table) -> "BackoffModel":
        """Return a copy with one more level, built from probabilities and back-off weights."""
        level = tuple(
            Table(table.keys, -np.log2(table.values)) for table in (chances, escapes)
        )
        return BackoffModel((*self.levels, level))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given its context.

        Only n-grams unseen at a level back off to the lower-order model, once per distinct suffix.
        """
        if not self.levels:
            return np.full(len(ngrams), 8.0)
        (ngram_bits, escape_bits), lower_order = self.levels[-1], BackoffModel(
            self.levels[:-1]
        )
        suffixes, inverse = np.unique(
            ngrams & suffix_mask(len(self.levels)), return_inverse=True
        )
        bits = ngram_bits.get(suffixes, np.nan)
        unseen = np.isnan(bits)
        bits[unseen] = lower_order.bits(suffixes[unseen]) + escape_bits.get(
            suffixes[unseen] >> 8
        )
        return bits[inverse]


def byte_ngrams(texts: Texts, length: int) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts."""
    windows = np.ndarray(len(texts.data), ">i8", bytes(7) + texts.data, strides=(1,))
    ngrams = windows.astype(np.int64) & suffix_mask(length)
    for pos in range(length - 1):
        indices = texts.offsets[:-1] + pos
        ngrams[indices[indices < texts.offsets[1:]]] |= suffix_mask(
            length
        ) ^ suffix_mask(pos + 1)
    return ngrams


def count_ngrams(
    examples: DataFrame,
    count_fn: Callable[[Texts], Table],
    length: int,
    max_ngrams: int,
) -> dict[str, Table]:
    """Count n-grams in the ``text`` column using ``count_fn`` and aggregate them by ``label``.

    At most ``max_ngrams`` counts are returned, which bounds model size. Above that limit, rare
    n-grams are merged under a shorter context, so the total count is preserved.
    """
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(f"n-grams have 1 to {MAX_NGRAM_LENGTH} bytes, not {length}")

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                chunk_counts = [
                    count_fn(Texts.of(texts[rows].to_pylist()))
                    for rows in batch_bounds(texts)
                ]
                totals = Table.total(chunk_counts)
                columns = [
                    pa.repeat(label, len(totals.keys)),
                    totals.keys,
                    totals.values,
                ]
                yield pa.record_batch(columns, ["label", "gram", "count"])

    labelled = examples.select(
        F.col("label").cast("string"), F.col("text").cast("binary")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_per_batch, "label string, gram long, count long"
    )
    counts = _prune_to_budget(
        _aggregate_counts(partial_counts.withColumn("known", F.lit(length))),
        length,
        max_ngrams,
    )
    table = counts.select("label", "gram", "count").toArrow()
    counts_by_label = {}
    for label in sorted(table["label"].unique().to_pylist()):
        label_rows = table.filter(pc.equal(table["label"], label))
        counts_by_label[label] = Table.tally(
            label_rows["gram"].to_numpy(), label_rows["count"].to_numpy()
        )
    return counts_by_label


def _aggregate_counts(counts: DataFrame) -> StagedDataFrame:
    return stage(
        counts.groupBy("label", "gram", "known").agg(F.sum("count").alias("count"))
    )


def _prune_to_budget(
    counts: StagedDataFrame, length: int, max_ngrams: int
) -> DataFrame:
    """Truncate the contexts of rare n-grams until at most ``max_ngrams`` remain.

    Only labels over their share of the budget are pruned. The count threshold doubles each pass.
    """
    min_count = 1
    while counts.rows > max_ngrams:
        sizes = stage(counts.frame.groupBy("label").agg(F.count("*").alias("ngrams")))
        if sizes.rows * 256 > max_ngrams:
            raise ValueError(
                f"{sizes.rows} labels need max_ngrams of {sizes.rows * 256} or more"
            )
        min_count *= 2
        is_over_budget = F.col("ngrams") > max_ngrams // sizes.rows
        should_truncate = (
            is_over_budget & (F.col("count") < min_count) & (F.col("known") > 1)
        )
        joined = lookup_join(counts.frame, sizes, "label")
        joined = joined.withColumn(
            "known", F.col("known") - should_truncate.cast("int")
        )
        mask = F.expr("shiftleft(1L, 8 * known) - 1")
        padding = F.bitwise_not(mask).bitwiseAND(
            _TRUNCATION_PADDING & suffix_mask(length)
        )
        counts = _aggregate_counts(
            joined.withColumn("gram", mask.bitwiseAND(joined.gram).bitwiseOR(padding))
        )
    return counts.frame
