"""Detect and redact personally identifiable information (PII).

Regex patterns detect well-formed PII. A conditional random field (CRF) over word-shape features
adds what the patterns miss, such as obfuscated addresses, local phone numbers or passwords. It
learns its entity types from a small table of labelled texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import (
    NON_ASCII_BYTES,
    Texts,
    hash_slots,
    group_into_lists,
    map_texts,
    concat_ranges,
    struct_array,
)
from tillmark.llm.columns import AliasedTable
from tillmark.llm.crf import OUTSIDE_TAG, Crf, fit_crf
from tillmark.llm.pii_patterns import (
    PATTERN_KINDS,
    fails_validation,
    find_pattern_spans,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + NON_ASCII_BYTES

_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_lowercase.encode() + NON_ASCII_BYTES)] = 1
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = 2
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT = 4

# Length bins used in the shape feature of tokens that contain digits.
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 7, 10, 13, 20])

_HASH_BITS = 15


class _Tokens:
    """Texts tokenized into alphanumeric runs and single punctuation marks, one sequence per line."""

    def __init__(self, texts: Texts) -> None:
        self.texts = texts
        self.words = texts.lower().words(_WORD_BYTES, alone=string.punctuation.encode())
        line_starts = np.searchsorted(
            self.words.starts, np.flatnonzero(texts.among(b"\n"))
        )
        self.lines = np.union1d(line_starts, self.words.offsets)

    def slots(self) -> np.ndarray:
        """Return hashed feature indices, one row per template, each in its own index range."""
        shape = self._around(self._shapes())
        word = self._around(self.words.hashes())
        templates = [
            [shape[0]],
            [shape[-1], shape[0]],
            [shape[0], shape[1]],
            [shape[-2], shape[-1], shape[0]],
            [shape[0], shape[1], shape[2]],
            *([word[offset]] for offset in (-3, -2, -1, 0, 2)),
        ]
        slots = [hash_slots(_HASH_BITS, *parts) for parts in templates]
        return slots + (np.arange(len(slots)) << _HASH_BITS)[:, None]

    def _shapes(self) -> np.ndarray:
        """Encode each token's character classes, adjacency to the previous token and a detail byte.

        The detail byte is the length bin for tokens with digits, the case of the first letter for
        words, or the character itself for punctuation.
        """
        starts, ends = self.words.starts, self.words.ends
        classes = np.frombuffer(
            self.texts.data.translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        class_mask = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
        detail = np.where(
            class_mask,
            classes[starts],
            np.frombuffer(self.texts.data, np.uint8)[starts],
        )
        has_digit = class_mask >= _DIGIT
        detail[has_digit] = np.searchsorted(
            _LENGTH_BIN_EDGES, (ends - starts)[has_digit], "right"
        )
        is_adjacent = starts == np.roll(ends, 1)
        is_adjacent[self.lines[:-1]] = False
        return (class_mask << 1 | is_adjacent) << 8 | detail

    def _around(self, values: np.ndarray) -> dict[int, np.ndarray]:
        """Return neighbouring tokens' values keyed by offset, zero-padded at line boundaries."""
        line_ids = np.repeat(np.arange(len(self.lines) - 1), np.diff(self.lines))
        positions = np.arange(len(values)) + 3 * (line_ids + 1)
        padded = np.zeros(len(values) + 3 * len(self.lines), values.dtype)
        padded[positions] = values
        return {offset: padded[positions + offset] for offset in range(-3, 3)}


@dataclass(frozen=True)
class PiiModel:
    """A trained BIO tagger. Tag ``2k + 1`` begins a ``kinds[k]`` span; ``2k + 2`` continues it."""

    kinds: list[str]
    feature_of_slot: np.ndarray
    crf: Crf

    def tagged_spans(self, texts: Texts) -> np.ndarray:
        """Return predicted spans as three rows: kind index, start byte and end byte."""
        tokens = _Tokens(texts)
        tags = self.crf.decode(self.feature_of_slot[tokens.slots()], tokens.lines)
        is_begin = tags % 2 == 1
        first_idx = np.flatnonzero(is_begin)
        boundaries = np.append(
            np.flatnonzero(is_begin | (tags == OUTSIDE_TAG)), len(tags)
        )
        last_idx = boundaries[np.searchsorted(boundaries, first_idx, "right")] - 1
        return np.array(
            [
                tags[first_idx] // 2,
                tokens.words.starts[first_idx],
                tokens.words.ends[last_idx],
            ]
        )


def fit_pii_model(labelled_df: DataFrame, max_bytes: int = 1_000_000) -> PiiModel:
    """Train on a small table of ``text`` and ``spans``, an array of ``kind``, ``start``, ``end``.

    Offsets are in code points and end-exclusive; a token belongs to the span in which it starts.
    Null texts and incomplete spans are ignored, and null ``spans`` is treated as empty. An empty
    table yields a model that adds no spans. The table size is checked before collecting it to the
    driver, and ``ValueError`` is raised if it exceeds ``max_bytes``.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    examples_df = labelled_df.filter(F.col("text") != "").select(
        "text", valid_spans.alias("spans")
    )
    total_bytes = (
        examples_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if total_bytes > max_bytes:
        raise ValueError(
            f"the labelled table has {total_bytes} bytes; sample it down to {max_bytes}"
        )
    rows = sorted(examples_df.toArrow().to_pylist(), key=repr)

    labelled_kinds = {span["kind"] for row in rows for span in row["spans"] or []}
    kinds = [*PATTERN_KINDS, *sorted(labelled_kinds - set(PATTERN_KINDS))]
    tokens = _Tokens(Texts.of([row["text"].encode() for row in rows]))
    slots = tokens.slots()
    used_slots = np.unique(slots)
    feature_of_slot = np.zeros(len(slots) << _HASH_BITS, np.int32)
    feature_of_slot[used_slots] = np.arange(1, len(used_slots) + 1)

    prev_tag, tag = np.indices((2 * len(kinds) + 1,) * 2)
    transition_mask = (
        (tag == OUTSIDE_TAG)
        | (tag % 2 == 1)
        | (tag == prev_tag)
        | (tag == prev_tag + 1)
    )
    tags = _spans_to_tags(tokens, [row["spans"] or [] for row in rows], kinds)
    crf = fit_crf(
        feature_of_slot[slots], tags, tokens.lines, len(used_slots) + 1, transition_mask
    )
    return PiiModel(kinds, feature_of_slot, crf)


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add ``spans``, with the ``kind``, ``start``, ``end`` and ``by_pattern`` flag of each match.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in
    ``PATTERN_KINDS`` order. All pattern matches are kept, even where kinds overlap; model spans are
    added only if they overlap no pattern match and fail no pattern validation. Texts are never
    truncated, and no shuffle is needed. Null and empty texts have no spans; identical texts get
    identical spans.
    """
    table = AliasedTable(docs, text=text_col)
    spans = map_texts(lambda texts: _detect_spans(model, texts), _SPANS_SCHEMA, "text")
    return table.restore(table.rows, spans=spans)


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first span. Null texts stay null.
    """

    def redact(texts: Texts) -> pa.Array:
        redacted = []
        for text_bytes, spans in zip(texts, _detect_spans(model, texts).to_pylist()):
            text = text_bytes.decode(errors="replace")
            parts = []
            cursor = 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
                cursor = max(cursor, span["end"])
            redacted.append("".join([*parts, text[cursor:]]))
        return pa.array(redacted, pa.string())

    table = AliasedTable(docs, text=text_col)
    redacted_text = F.when(
        F.col("text").isNotNull(), map_texts(redact, "string", "text")
    )
    return table.restore(table.rows, **{text_col: redacted_text})


def _detect_spans(model: PiiModel, texts: Texts) -> pa.Array:
    matches = [
        (PATTERN_KINDS.index(kind), offset + start, offset + end)
        for offset, text in zip(texts.offsets.tolist(), texts)
        for kind, start, end in find_pattern_spans(text)
    ]
    pattern_spans = np.array(matches, np.int64).reshape(-1, 3).T
    crf_spans = model.tagged_spans(texts)
    covered = np.sort(concat_ranges(pattern_spans[1], pattern_spans[2]))
    candidates = crf_spans[
        :,
        np.searchsorted(covered, crf_spans[1])
        == np.searchsorted(covered, crf_spans[2]),
    ]
    is_invalid = [
        fails_validation(model.kinds[kind], texts.data[start:end])
        for kind, start, end in candidates.T
    ]
    extra_spans = candidates[:, ~np.array(is_invalid, bool)]

    spans = np.concatenate([pattern_spans, extra_spans], axis=1)
    order = np.lexsort(spans[:2])
    text_indices = np.searchsorted(texts.offsets, spans[1, order], "right") - 1
    start, end = texts.code_points(text_indices, spans[1:, order])
    kind = pa.array(model.kinds).take(spans[0, order])
    span_structs = struct_array(
        kind=kind, start=start, end=end, by_pattern=order < len(matches)
    )
    return group_into_lists(span_structs, text_indices, len(texts))


def _spans_to_tags(
    tokens: _Tokens, spans: list[list[dict]], kinds: list[str]
) -> np.ndarray:
    words = tokens.words
    positions = tokens.texts.code_points(words.owners(), words.starts)
    span_ids = np.full(len(words), -1)
    kind_ids = np.zeros(len(words), np.intp)
    for start, end, text_spans in zip(words.offsets, words.offsets[1:], spans):
        for span_id, span in enumerate(text_spans):
            bounds = start + np.searchsorted(
                positions[start:end], [span["start"], span["end"]]
            )
            span_ids[slice(*bounds)], kind_ids[slice(*bounds)] = span_id, kinds.index(
                span["kind"]
            )
    is_continuation = span_ids == np.roll(span_ids, 1)
    is_continuation[tokens.lines[:-1]] = False
    return np.where(span_ids < 0, OUTSIDE_TAG, 2 * kind_ids + 1 + is_continuation)
