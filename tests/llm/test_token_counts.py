"""The automaton's WordPiece counts equal those of greedy matching with backtracking."""

import base64
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces

WORD_PIECES_STRATEGY = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation.encode())
WORD_PATTERN = re.compile(
    rb"[^\s%s]+|[%s]" % (ESCAPED_PUNCTUATION, ESCAPED_PUNCTUATION)
)


def _count_greedy_pieces(word, initial_pieces, continuation_pieces):
    count = start = 0
    while start < len(word):
        ends = range(min(len(word), start + 8), start, -1)
        match_ends = [
            end
            for end in ends
            if word[start:end] in (continuation_pieces if start else initial_pieces)
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[0]
    return count


def _reference_token_counts(text, initial_pieces, continuation_pieces):
    piece_counts = [
        _count_greedy_pieces(word, initial_pieces, continuation_pieces)
        for word in WORD_PATTERN.findall((text or "").encode())
    ]
    return (
        len(piece_counts),
        sum(max(count, 1) for count in piece_counts),
        piece_counts.count(0),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(WORD_PIECES_STRATEGY, WORD_PIECES_STRATEGY, st.data())
def test_failure_links_match_backtracking_reference(
    initial_pieces, continuation_pieces, data
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    piece_strategy = st.sampled_from(
        sorted(initial_pieces | continuation_pieces | {b"a"})
    )
    for word in data.draw(
        st.lists(st.lists(piece_strategy, max_size=5).map(b"".join), max_size=10)
    ):
        assert automaton.count(word) == _count_greedy_pieces(
            word, initial_pieces, continuation_pieces
        )


def test_counts_tokens_in_texts_and_words_of_any_length(spark, tmp_path):
    initial_pieces = b"ta tane Ta ro x . 12".split()
    continuation_pieces = b"ta ne nero mi x xxxy".split()
    lines = initial_pieces + [b"##" + piece for piece in continuation_pieces]
    (tmp_path / "pieces.txt").write_bytes(b"\n".join([*lines, b"", b"##"]))
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 5000), "x" * 300_000, "tanero,ro-mi"]
    counts_df = count_tokens(
        create_documents_df(spark, texts), read_word_pieces(tmp_path / "pieces.txt")
    )
    assert [row[2:] for row in by_id(counts_df)] == [
        _reference_token_counts(t, initial_pieces, continuation_pieces) for t in texts
    ]


def test_tiktoken_rank_file_covers_every_word(spark, tmp_path):
    byte_tokens = [bytes([value]) for value in range(256)]
    ranked_tokens = enumerate([*byte_tokens, b" tane", b"romi", b"  "])
    path = tmp_path / "made_up.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in ranked_tokens
        )
    )
    texts = [*EDGE_CASE_TEXTS, "taneromi romi"]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = [
        row[1:]
        for row in by_id(jobs.count_word_pieces(spark, str(tmp_path), str(path)))
    ]
    assert actual == [
        _reference_token_counts(text, [*byte_tokens, b"tane"], [*byte_tokens, b"romi"])
        for text in texts
    ]
    assert actual[-1] == (2, 6, 0)
