"""An FM-index (Ferragina and Manzini, 2000) for batched phrase lookups.

Each index covers one corpus shard and is built within a task. The text is a sequence of word ids,
with 0 as the passage separator. Matches never span passages.
"""

import numpy as np

from tillmark.llm.batches import concat_ranges

SEPARATOR = 0


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._blocks), dtype=np.int64)
        )
        self.zeros = len(bits) - self._ones_before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        block_idx = positions >> 6
        blocks = self._blocks[block_idx]
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return blocks & mask > 0, self._ones_before[block_idx] + np.bitwise_count(
            blocks & (mask - 1)
        )


class WaveletTree:
    """A wavelet tree in matrix layout (Claude and Navarro, 2012), least significant bit first.

    This bit order sorts the leaves by symbol, so a descent ends at the number of smaller symbols
    plus the rank of the query symbol. That sum is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int) -> None:
        self._levels = []
        for depth in range(max_symbol.bit_length()):
            bits = symbols & (1 << depth) > 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions for ``symbols``, defaulting to the stored symbols."""
        for depth, level in enumerate(self._levels):
            stored_bits, ranks = level.probe(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << depth) > 0
            positions = np.where(go_right, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a separator-terminated text."""

    def __init__(
        self, text: np.ndarray, max_symbol: int, sample_every: int = 8
    ) -> None:
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        # Always sample the start of a passage so that locate queries never cross a separator.
        is_sampled = (suffixes % sample_every == 0) | (bwt == SEPARATOR)
        self._length = len(text)
        self._occurs = np.bincount(text, minlength=max_symbol + 1) > 0
        self._transform = WaveletTree(bwt, max_symbol)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match, using backward search.

        ``phrases`` has one row per phrase, left-padded with separators. Adjacent phrases share the
        search steps for a common suffix, so sorting them by suffix speeds up the search.
        """
        active = np.arange(len(phrases))
        for symbols in phrases.T:
            active = active[self._occurs[symbols[active]]]
        bounds = np.zeros((2, len(phrases)), np.int64)
        bounds[1, active] = self._length
        for symbols in phrases.T[::-1]:
            active = active[
                (bounds[0, active] < bounds[1, active]) & (symbols[active] != SEPARATOR)
            ]
            queries = np.vstack([bounds[:, active], symbols[active]])
            is_new = np.diff(queries, prepend=-1).any(axis=0)
            next_bounds = self._transform.descend(
                queries[:2, is_new], queries[2, is_new]
            )
            bounds[:, active] = next_bounds[:, np.cumsum(is_new) - 1]
        phrase_idx = np.repeat(np.arange(len(phrases)), bounds[1] - bounds[0])
        return phrase_idx, self._locate(concat_ranges(*bounds))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] += self._samples[sample_idx[is_sampled]]
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    Each separator is treated as a distinct symbol, so comparisons never run past one.
    """
    suffixes = np.argsort(text, kind="stable")
    keys = np.where(text[suffixes] == SEPARATOR, suffixes - len(text), text[suffixes])
    ranks = np.empty(len(text), np.int64)
    rows = np.arange(len(text))
    prefix_len = 1
    while len(rows):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[rows]] = np.maximum.accumulate(rows * is_boundary[:-1])
        rows = rows[~(is_boundary[:-1] & is_boundary[1:])]
        tied = suffixes[rows]
        keys = ranks[tied] * len(text) + ranks[tied + prefix_len]
        order = np.argsort(keys)
        suffixes[rows], keys, prefix_len = tied[order], keys[order], 2 * prefix_len
    return suffixes
