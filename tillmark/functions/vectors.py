"""Vector column functions and conversions to and from NumPy matrices.

Vectors are *packed* between tasks: the float32 elements are stored as a single binary value, which
Spark copies in bulk rather than per element. User-facing results are unpacked to ``array<float>``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_BYTES = 4


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert packed vectors to a read-only matrix with one row per vector."""
    if not len(vectors):
        return np.zeros((0, dim), np.float32)
    row_bytes = dim * FLOAT_BYTES
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows = combined.cast(pa.binary(row_bytes))
    values = np.frombuffer(
        rows.buffers()[1], "<f4", len(rows) * dim, rows.offset * row_bytes
    )
    return values.reshape(-1, dim)


def to_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of packed vectors."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, "<f4").reshape(-1))
    row_type = pa.binary(matrix.shape[1] * FLOAT_BYTES)
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def pack_vector(vector: Column | str, dim: int) -> Column:
    """Convert an ``array<float>`` column to packed vectors."""

    @F.arrow_udf("binary")
    def pack(arrays: pa.Array) -> pa.Array:
        return to_column(pc.list_flatten(arrays).to_numpy().reshape(-1, dim))

    return pack(vector)


def unpack_vector(vector: Column | str, dim: int) -> Column:
    """Convert a packed vector column to ``array<float>``."""

    @F.arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * dim
        return pa.ListArray.from_arrays(offsets, to_matrix(vectors, dim).reshape(-1))

    return unpack(vector)


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Right-multiply a packed vector by a matrix."""

    @F.arrow_udf("binary")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_column(to_matrix(vectors, len(matrix)) @ matrix)

    return multiply(vector)


def l2_normalize(vector: Column | str, dim: int) -> Column:
    """Scale a packed vector to unit L2 norm. Zero vectors are unchanged."""

    @F.arrow_udf("binary")
    def scale(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, dim)
        return to_column(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-30)
        )

    return scale(vector)


def zero_vector(dim: int) -> Column:
    """Return a packed vector of ``dim`` zeros."""
    return F.lit(bytes(dim * FLOAT_BYTES))


def random_vector(key: Column, dim: int, seed: int) -> Column:
    """Generate a packed vector with values in [-1, 1), determined only by the key and seed."""

    @F.arrow_udf("binary")
    def expand(hashes: pa.Array) -> pa.Array:
        return to_column(random_matrix(hashes.to_numpy(), slice(0, dim)))

    return expand(F.xxhash64(F.lit(seed), key))


def random_matrix(hashes: np.ndarray, columns: slice) -> np.ndarray:
    """Generate the given columns of a SplitMix64 random matrix, seeded by a 64-bit hash per row."""
    counters = np.arange(columns.start + 1, columns.stop + 1, dtype=np.uint64)
    bits = hashes.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits >> 40).astype(np.float32) / (1 << 23) - 1
