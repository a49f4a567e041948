"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and queries it for every
benchmark window (word n-gram). Documents are not shuffled, so neither a passage shared by thousands
of documents nor a hot source can cause skew. Matching is exact; windows are not hashed.

A benchmark that is too large to broadcast is processed in blocks. Each block requires one scan of
the documents, and only its matches are materialized.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import (
    BATCH_BYTES,
    NON_ASCII_BYTES,
    Texts,
    Words,
    group_into_lists,
    map_texts,
    range_sums,
    concat_ranges,
    struct_array,
)
from tillmark.llm.columns import AliasedTable
from tillmark.llm.fm_index import SEPARATOR, FmIndex
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_running_totals
from tillmark.operators.staging import pin, stage
from tillmark.session import broadcast_bytes

WINDOW_WORDS = 10

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + NON_ASCII_BYTES

# Approximate memory footprint of a benchmark's windows relative to its raw text.
_WINDOW_GROWTH = 16

# Every shard is queried for every window, so scale shard size with the window count, up to a cap.
_SHARD_BYTES_PER_WINDOW = 8
_MAX_SHARD_BYTES = 4 * BATCH_BYTES

_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, first_word: long, end_word: long>>"
)
_MATCHES_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with the spans that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with ASCII letters lowercased. A window is ``window_words``
    consecutive words of an item, or the entire item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``spans``: runs of matched words, from ``start`` to ``end`` in code points and from
      ``first_word`` to ``end_word``, end-exclusive. Overlapping or adjacent matches are merged.

    Texts are never truncated, and duplicate rows get identical results. Null and empty texts in
    either input have no words. Items with a null ID still match but are omitted from ``item_ids``.
    """
    table, df = _match_benchmark(docs, benchmark, window_words, text_col)
    return table.restore(df, "n_words", "n_hit", "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a span. Rows with null text are kept."""
    table, df = _match_benchmark(docs, benchmark, window_words, text_col)
    return table.restore(df.filter(F.size("spans") == 0))


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from each text, keeping all rows.

    Texts without matches, including nulls, are unchanged. A text may become empty. Words that
    become adjacent after a removal are not checked for new matches.
    """

    def remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
        cleaned_texts = []
        for raw_text, doc_spans in zip(texts, spans.to_pylist()):
            text = raw_text.decode(errors="replace")
            gaps = zip(
                [0, *(s["end"] for s in doc_spans)],
                [*(s["start"] for s in doc_spans), None],
            )
            cleaned_texts.append("".join(text[start:end] for start, end in gaps))
        return pa.array(cleaned_texts, pa.string())

    table, df = _match_benchmark(docs, benchmark, window_words, text_col)
    has_match = F.size("spans") > 0
    cleaned = map_texts(
        remove_spans, "string", F.when(has_match, F.col("text")), F.col("spans")
    )
    return table.restore(
        df, **{text_col: F.when(has_match, cleaned).otherwise(F.col("text"))}
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, text_col: str
) -> tuple[AliasedTable, DataFrame]:
    table = AliasedTable(docs, text=text_col)
    blocks = (_Windows(items, window_words) for items in _benchmark_blocks(benchmark))
    first_block = next(blocks)
    df = _with_block_matches(table.rows, blocks).withColumn(
        "found", _build_search_column(first_block, F.col("spans"))
    )
    result_cols = {name: F.col("found")[name] for name in ("n_words", "n_hit", "spans")}
    result_cols["item_ids"] = F.sort_array(F.array_union("item_ids", "found.item_ids"))
    return table, df.withColumns(result_cols)


def _with_block_matches(df: DataFrame, blocks: Iterator["_Windows"]) -> DataFrame:
    """Search for each block in turn and add the concatenated, unmerged ``item_ids`` and ``spans``."""
    defaults = {
        "item_ids": F.array().cast("array<string>"),
        "spans": F.array().cast(_SPANS_SCHEMA),
    }
    keyed_df = df.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )

    def find_matches(windows: _Windows) -> DataFrame:
        results = F.array(_build_search_column(windows, defaults["spans"]))
        matched_df = keyed_df.select(
            "digest", F.inline(F.filter(results, lambda x: x.n_hit > 0))
        )
        return pin(matched_df.select("digest", *defaults).distinct())

    block_dfs = [find_matches(windows) for windows in blocks]
    if not block_dfs:
        return df.withColumns(defaults)
    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in defaults)
    matches_by_digest = (
        reduce(DataFrame.unionByName, block_dfs).groupBy("digest").agg(*agg_exprs)
    )
    joined_df = lookup_join(keyed_df, matches_by_digest, "digest", "left")
    return joined_df.withColumns(
        {name: F.coalesce(name, expr) for name, expr in defaults.items()}
    )


def _build_search_column(windows: "_Windows", earlier: Column) -> Column:
    target_bytes = len(windows.phrases) * _SHARD_BYTES_PER_WINDOW
    shard_bytes = min(max(target_bytes, BATCH_BYTES), _MAX_SHARD_BYTES)
    search = partial(_search_shard, windows)
    return map_texts(search, _MATCHES_SCHEMA, "text", earlier, batch_bytes=shard_bytes)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks small enough to broadcast. Each costs one document scan."""
    block_bytes = max(1024, broadcast_bytes(benchmark.sparkSession) // _WINDOW_GROWTH)
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    non_empty = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    items = stage(non_empty, total=F.sum(item_bytes))
    total_bytes = items.metrics["total"] or 0
    if total_bytes <= block_bytes:
        yield items.frame.toArrow()
        return
    offsets_df = pin(
        with_running_totals(items.frame, ["item_id", "text"], size=item_bytes)
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.filter(
            F.col("size_before").between(start, start + block_bytes - 1)
        ).toArrow()


class _Windows:
    """Distinct benchmark windows as rows of token IDs, with an inverted index to their items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = (
            Texts.of(items["text"].cast(pa.binary()).to_pylist())
            .lower()
            .words(_WORD_BYTES)
        )
        self.vocabulary = words.to_arrow().unique()
        self.item_ids = items["item_id"].combine_chunks()

        item_idx = words.owners()
        positions = np.arange(len(words))
        first_pos = words.offsets[item_idx]
        last_pos = words.offsets[item_idx + 1] - 1
        ends = positions[
            (positions - first_pos >= window_words - 1) | (positions == last_pos)
        ]
        word_idx = ends[:, None] + np.arange(1 - window_words, 1)
        windows = self.numbers(words)[word_idx.clip(min=0)] * (
            word_idx >= first_pos[ends, None]
        )
        reversed_windows, window_ids = np.unique(
            windows[:, ::-1], axis=0, return_inverse=True
        )
        self.phrases = np.asfortranarray(reversed_windows[:, ::-1])
        self.lengths = np.count_nonzero(self.phrases, axis=1)

        window_ids, self._items = _distinct_pairs(window_ids, item_idx[ends])
        self._item_offsets = np.searchsorted(
            window_ids, np.arange(len(self.phrases) + 1)
        )

    def numbers(self, words: Words) -> np.ndarray:
        """Encode words as token IDs. Out-of-vocabulary words cannot match and become separators."""
        vocab_idx = pc.index_in(words.to_arrow(), self.vocabulary).fill_null(
            SEPARATOR - 1
        )
        return (vocab_idx.to_numpy() + 1).astype(
            np.min_scalar_type(len(self.vocabulary))
        )

    def items_by_text(
        self, text_ids: np.ndarray, window_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the IDs of the items that contain any of its matched windows."""
        text_ids, window_ids = _distinct_pairs(text_ids, window_ids)
        starts = self._item_offsets[window_ids]
        ends = self._item_offsets[window_ids + 1]
        item_idx = self._items[concat_ranges(starts, ends)]
        text_ids, item_idx = _distinct_pairs(
            np.repeat(text_ids, ends - starts), item_idx
        )
        item_ids = self.item_ids.take(item_idx)
        has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
        return group_into_lists(item_ids.filter(has_id), text_ids[has_id], n_texts)


def _search_shard(windows: _Windows, shard: Texts, earlier: pa.ListArray) -> pa.Array:
    """Search a shard for benchmark windows and merge the matches with the ``earlier`` spans."""
    words = shard.lower().words(_WORD_BYTES)
    token_ids = windows.numbers(words)
    text_ids = words.owners()

    # The indexed sequence has one separator after each document and per out-of-vocabulary run.
    in_vocab_idx = np.flatnonzero(token_ids)
    needs_separator = np.diff(in_vocab_idx + text_ids[in_vocab_idx], prepend=-1) > 1
    positions = np.arange(len(in_vocab_idx)) + np.cumsum(needs_separator)
    sequence = np.full(
        len(in_vocab_idx) + needs_separator.sum() + 1, SEPARATOR, token_ids.dtype
    )
    sequence[positions] = token_ids[in_vocab_idx]

    window_ids, match_positions = FmIndex(sequence, len(windows.vocabulary)).find(
        windows.phrases
    )
    match_starts = in_vocab_idx[np.searchsorted(positions, match_positions)]
    is_hit = np.zeros(len(words), bool)
    is_hit[concat_ranges(match_starts, match_starts + windows.lengths[window_ids])] = (
        True
    )

    text_offsets = np.repeat(words.offsets[:-1], earlier.value_lengths().to_numpy())
    bounds = (
        earlier.flatten().field(name).to_numpy() for name in ("first_word", "end_word")
    )
    is_hit[concat_ranges(*(text_offsets + bound for bound in bounds))] = True
    return struct_array(
        n_words=words.counts(),
        n_hit=range_sums(is_hit, words.offsets),
        item_ids=windows.items_by_text(text_ids[match_starts], window_ids, len(shard)),
        spans=_hits_to_spans(shard, words, np.flatnonzero(is_hit), text_ids),
    )


def _hits_to_spans(
    shard: Texts, words: Words, hits: np.ndarray, text_ids: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into spans, grouped by text."""
    gapped_hits = hits + text_ids[hits]
    first_pos = hits[np.diff(gapped_hits, prepend=-2) > 1]
    last_pos = hits[np.diff(gapped_hits, append=len(words) + len(shard) + 1) > 1]
    rows = text_ids[first_pos]
    start, end = shard.code_points(
        rows, np.array([words.starts[first_pos], words.ends[last_pos]])
    )
    offsets = words.offsets[rows]
    spans = struct_array(
        start=start,
        end=end,
        first_word=first_pos - offsets,
        end_word=last_pos + 1 - offsets,
    )
    return group_into_lists(spans, rows, len(shard))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
