"""Filter out dissimilar vectors using 32-byte sketches, to avoid shuffling the full vectors.

Each sketch bit records which side of a random hyperplane a vector lies on (Charikar, 2002). Two
sketches differ in each bit with probability equal to the angle between the vectors divided by pi.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.llm.cap_filters import normalize_rows

SKETCH_BITS = 256


def sketch_vector(vector: Column | str, seed: int) -> Column:
    """Compute the sketch of a finite, non-zero vector."""

    @F.arrow_udf("binary")
    def sketch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        sketches = np.zeros((len(vectors), SKETCH_BITS // 64), np.uint64)
        for dim in np.unique(dims):
            sketches[dims == dim] = sketch_matrix(
                normalize_rows(vectors.filter(dims == dim)), seed
            )
        return pa.array([row.tobytes() for row in sketches], pa.binary())

    return sketch(vector)


def sketch_matrix(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Compute the sketch of each matrix row, packed into 64-bit words."""
    normals = np.random.default_rng([seed, 0, SKETCH_BITS]).normal(
        size=(matrix.shape[1], SKETCH_BITS)
    )
    return np.packbits(matrix @ normals > 0, axis=1).view(np.uint64)


def sketches_to_words(sketches: pa.Array) -> np.ndarray:
    """Convert a column of sketches to the 64-bit word layout that ``sketch_matrix`` returns."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        -1, SKETCH_BITS // 64
    )


def max_hamming_distance(min_cosine: float) -> int:
    """Return the Hamming threshold for ``min_cosine``, with a false negative rate below 1e-6."""
    flip_prob = math.acos(max(-1.0, min(min_cosine, 1.0))) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob >= 1e-6:
            return bits
    return 0


def find_first_similar(
    sketches: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each row, find the first other row in its group within ``max_distance`` bits, or -1.

    Each search stops at its first match, so a near-duplicate group of any size takes two iterations.
    """
    sizes = np.diff(offsets)
    candidates = np.repeat(offsets[:-1], sizes)
    group_ends = np.repeat(offsets[1:], sizes)
    matches = np.full(len(sketches), -1)
    pending = np.arange(len(sketches))
    while len(pending):
        distances = np.bitwise_count(sketches[pending] ^ sketches[candidates]).sum(
            axis=1
        )
        is_match = (distances <= max_distance) & (candidates != pending)
        matches[pending[is_match]] = candidates[is_match]
        still_pending = ~is_match & (candidates + 1 < group_ends[pending])
        pending = pending[still_pending]
        candidates = candidates[still_pending] + 1
    return matches
