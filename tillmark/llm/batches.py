"""Utilities for running NumPy kernels on bounded batches without splitting texts or groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels allocate tens of bytes of intermediate arrays per byte of input text.
BATCH_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ASCII_BYTES = bytes(range(0x80, 0x100))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def all_bytes_except(excluded: bytes) -> bytes:
    """Return all byte values not in ``excluded``."""
    return bytes(value for value in range(256) if value not in excluded)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes | None]) -> "Texts":
        """Concatenate texts into one buffer, treating nulls as empty."""
        values = [text or b"" for text in texts]
        return cls(b"".join(values), np.cumsum([0, *map(len, values)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def among(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        lookup = np.zeros(256, bool)
        lookup[list(values)] = True
        return np.frombuffer(self.data.translate(lookup.tobytes()), bool)

    def words(self, alphabet: bytes, alone: bytes = b"") -> "Words":
        """Tokenize into maximal runs of ``alphabet``. Bytes in ``alone`` are single-byte words."""
        in_alphabet = self.among(alphabet)
        in_word = in_alphabet | self.among(alone) if alone else in_alphabet
        is_boundary = np.ones(len(in_alphabet) + 1, bool)
        is_boundary[1:-1] = ~(in_alphabet[:-1] & in_alphabet[1:])
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def code_points(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        trail_bytes = np.flatnonzero(self.among(bytes(range(0x80, 0xC0))))
        starts = self.offsets[text_ids]
        n_trail = np.searchsorted(trail_bytes, positions) - np.searchsorted(
            trail_bytes, starts
        )
        return positions - starts - n_trail


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Compute each word's feature hash from its length and its first and last eight bytes."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        padding_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefix = windows[self.starts] << padding_bits
        suffix = windows[np.maximum(self.starts, self.ends - 8)] << padding_bits
        return hash_combine(lengths, prefix, suffix)


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into 64-bit hashes."""
    state = np.ones(1, np.uint64)
    for part in parts:
        state = (
            state ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state * _HASH_MULTIPLIER


def hash_slots(bits: int, *parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise and hash them into ``2 ** bits`` buckets."""
    return (hash_combine(*parts) >> np.uint64(64 - bits)).view(np.int64)


def mark_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate 64-bit hashes, excluding first occurrences.

    Each hash's index is packed into its low bits, because an unstable sort is several times faster
    than a stable one. Falls back to a stable sort only if distinct hashes collide in the high bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(packed) & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(hashes, kind="stable")
        sorted_hashes = hashes[order]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[1:]] = sorted_hashes[1:] == sorted_hashes[:-1]
    return is_duplicate


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The offsets must cover all values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into ``n_rows`` lists. The values must be sorted by ``row_ids``."""
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def batch_bounds(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``batch_bytes`` each. A text is never split, even if oversized."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // batch_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to batches of ``Texts`` and any extra columns."""

    def apply(texts: pa.Array, *arrays: pa.Array) -> pa.Array:
        results = [
            kernel(
                Texts.of(texts[rows].to_pylist()), *(array[rows] for array in arrays)
            )
            for rows in batch_bounds(texts, batch_bytes)
        ]
        return pa.concat_arrays(results)

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(apply, return_type)(text.cast("binary"), *extra_cols)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by non-null ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets. Unlike a grouped map, this lets a kernel process
    thousands of small groups per call. The caller must bound the group size.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        offsets = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])
