"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy WordPiece tokenization takes the longest token that starts a word, then the longest that
continues it, and so on. Song et al. (2021) avoid backtracking: each node of the vocabulary trie
stores a failure link, where matching resumes when the next byte has no edge, and its failure pops,
the tokens emitted when that link is followed. Counting only requires the number of those tokens.
"""

import base64
import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import (
    BATCH_BYTES,
    WHITE_SPACE,
    Texts,
    all_bytes_except,
    map_texts,
    range_sums,
    struct_array,
)
from tillmark.llm.columns import AliasedTable

_PUNCTUATION = string.punctuation.encode()

# Root nodes of the two tries, and the sentinel failure link for nodes that cannot emit a token.
_WORD_START, _PIECE_START, _DEAD_END = 0, 1, -1


class PieceAutomaton:
    """Tries of word-initial and continuation tokens, connected by failure links."""

    def __init__(
        self, initial: Iterable[bytes], continuations: Iterable[bytes]
    ) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminals = set()
        for root, tokens in ((_WORD_START, initial), (_PIECE_START, continuations)):
            for token in tokens:
                node = root
                for byte in token:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminals.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        self._links = [_DEAD_END] * len(children)
        self._pops = [0] * len(children)
        # Traverse breadth-first, because a failure link points to a shallower node.
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent].items():
                failure = (
                    (_PIECE_START, 1)
                    if child in terminals
                    else self._fail(parent, byte)
                )
                self._links[child], self._pops[child] = failure
                queue.append(child)

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        node = _WORD_START
        num_tokens = 0
        edges = self._edges
        for byte in word:
            child = edges.get(node << 8 | byte)
            if child is None:
                child, num_popped = self._fail(node, byte)
                if child == _DEAD_END:
                    return 0
                num_tokens += num_popped
            node = child
        while node > _PIECE_START:
            node, num_tokens = self._links[node], num_tokens + self._pops[node]
        return num_tokens if node == _PIECE_START else 0

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the pop count."""
        num_popped = 0
        while self._links[node] != _DEAD_END:
            node, num_popped = self._links[node], num_popped + self._pops[node]
            if (child := self._edges.get(node << 8 | byte)) is not None:
                return child, num_popped
        return _DEAD_END, 0


def read_word_pieces(path: str | Path, marker: bytes = b"##") -> PieceAutomaton:
    """Load a vocabulary with one token per line, where ``marker`` prefixes continuation tokens."""
    tokens = Path(path).read_bytes().splitlines()
    return PieceAutomaton(
        (token for token in tokens if not token.startswith(marker)),
        (token.removeprefix(marker) for token in tokens if token.startswith(marker)),
    )


def read_byte_ranks(path: str | Path) -> PieceAutomaton:
    """Load a byte-level rank file (``.tiktoken``) as a WordPiece vocabulary.

    Tokens with a leading space are word-initial, and the rest are continuations. Single bytes are
    both, so every word can be tokenized. Merge ranks are ignored: counts come from longest-match
    tokenization, so they only approximate those of byte-pair encoding.
    """
    tokens = [base64.b64decode(token) for token in Path(path).read_bytes().split()[::2]]
    suffixes = [token for token in tokens if not token.startswith(b" ")]
    initial = [token[1:] for token in tokens if token.startswith(b" ")]
    return PieceAutomaton(
        initial + [token for token in suffixes if len(token) == 1], suffixes
    )


def count_tokens(
    docs: DataFrame, vocabulary: PieceAutomaton, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Case
    and accents are preserved. A word that cannot be tokenized counts as one unknown token. Words
    and texts are never truncated, null and empty texts count as 0, and identical texts get
    identical counts.
    """

    def count_batch(texts: Texts) -> pa.Array:
        words = texts.words(
            all_bytes_except(WHITE_SPACE + _PUNCTUATION), alone=_PUNCTUATION
        )
        encoded = words.to_arrow().dictionary_encode()
        counts_by_id = np.fromiter(
            map(vocabulary.count, encoded.dictionary.to_pylist()), np.int64
        )
        token_counts = counts_by_id[encoded.indices.to_numpy()]
        return struct_array(
            n_words=words.counts(),
            n_tokens=range_sums(token_counts.clip(min=1), words.offsets),
            n_unknown=range_sums(token_counts == 0, words.offsets),
        )

    fields = ("n_words", "n_tokens", "n_unknown")
    # Each distinct word is tokenized once per batch, so larger batches save work.
    counts_col = map_texts(
        count_batch,
        ", ".join(f"{name} long" for name in fields),
        "text",
        batch_bytes=4 * BATCH_BYTES,
    )
    table = AliasedTable(docs, text=text_col)
    counts_df = table.rows.withColumn("counted", counts_col)
    return table.restore(counts_df, **{name: F.col("counted")[name] for name in fields})
