"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their cosine similarity exceeds a threshold.
Similar vectors tend to pass the same filters. A product code splits a randomly rotated space into
blocks and samples a small codebook for each; every combination of one codeword per block defines a
direction. Scoring a vector against the codewords alone is enough to enumerate all the filters it
passes, out of millions of directions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.llm.batches import group_into_lists

_VECTOR_BATCH_SIZE = 128

# Embed low-dimensional vectors in blocks this wide so that random codewords are well separated.
_MIN_BLOCK_WIDTH = 32


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` independent product codes of ``words ** blocks`` directions each.

    A vector passes about ``passed`` filters per code, and collides with an unrelated vector with
    probability about ``passed ** 2 / words ** blocks``. With the defaults, recall is over 99% for
    pairs with cosine similarity 0.93. More codes increase recall. More codewords or blocks reduce
    bucket sizes on large datasets, but require more codes to compensate.
    """

    codes: int = 24
    blocks: int = 2
    words: int = 1024
    passed: float = 2.0
    seed: int = 0

    def of(self, vector: Column | str) -> Column:
        """Return the sorted IDs of all filters that a finite, non-zero vector passes."""

        @F.arrow_udf("array<long>")
        def decode(vectors: pa.Array) -> pa.Array:
            dims = vectors.value_lengths().to_numpy()
            matches = []
            for dim in np.unique(dims):
                dim_rows = np.flatnonzero(dims == dim)
                rows, filter_ids = self.decode(normalize_rows(vectors.take(dim_rows)))
                matches.append([dim_rows[rows], filter_ids])
            rows, filter_ids = np.concatenate(matches, axis=1)
            order = np.lexsort([filter_ids, rows])
            return group_into_lists(filter_ids[order], rows[order], len(vectors))

        return decode(vector)

    def decode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all matching (row index, filter ID) pairs as an array of shape ``(2, n)``."""
        threshold = self.threshold(unit_vectors.shape[1])
        matches = []
        for code_id in range(self.codes):
            rotation, codebooks = self.code(code_id, unit_vectors.shape[1])
            for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
                batch = unit_vectors[start : start + _VECTOR_BATCH_SIZE].astype(
                    np.float32
                )
                rows, directions = _list_decode(batch @ rotation @ codebooks, threshold)
                matches.append(
                    [start + rows, code_id * self.words**self.blocks + directions]
                )
        return np.concatenate(matches, axis=1)

    def code(self, code_id: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate a code's per-block projections and codebooks (one codeword per column)."""
        rng = np.random.default_rng([self.seed, code_id])
        width = self._block_width(dim)
        rotation = np.linalg.qr(rng.normal(size=(self.blocks * width, dim))).Q
        codebooks = rng.normal(size=(self.blocks, width, self.words))
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * np.sqrt(
            self.blocks
        )
        projections = rotation.reshape(self.blocks, width, dim).transpose(0, 2, 1)
        return projections.astype(np.float32), codebooks.astype(np.float32)

    def threshold(self, dim: int) -> float:
        """Return the cosine threshold whose cap averages ``passed`` directions per code."""
        cosines = np.linspace(1, -1, 40_001)
        area = np.cumsum(
            (1 - cosines**2) ** ((self.blocks * self._block_width(dim) - 3) / 2)
        )
        return float(
            np.interp(self.passed / self.words**self.blocks, area / area[-1], cosines)
        )

    def _block_width(self, dim: int) -> int:
        return max(_MIN_BLOCK_WIDTH, -(-dim // self.blocks))


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to L2-normalized float64 rows."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate codewords block by block, pruning candidates that cannot reach the threshold."""
    max_scores = scores.max(axis=2)
    rows = np.arange(scores.shape[1])
    residual = np.full(len(rows), threshold, np.float32)
    directions = np.zeros_like(rows)
    for block, block_scores in enumerate(scores):
        min_required = residual - max_scores[block + 1 :].sum(axis=0)[rows]
        is_feasible = (block_scores[rows] if block else block_scores) >= min_required[
            :, None
        ]
        candidates, codewords = np.divmod(
            np.flatnonzero(is_feasible), block_scores.shape[1]
        )
        rows = rows[candidates]
        residual = residual[candidates] - block_scores[rows, codewords]
        directions = directions[candidates] * block_scores.shape[1] + codewords
    return rows, directions
