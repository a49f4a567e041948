"""Test the vectorised text helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_component_ids
from tillmark.llm.batches import (
    Texts,
    batch_bounds,
    range_sums,
    mark_duplicates,
    align_batches_to_groups,
)
from tillmark.llm.clusters import find_component_roots
from tillmark.llm.fitting import fit_logistic, sigmoid

property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(st.integers(0, 9) | st.sampled_from([1 << 40, 1 << 63, (1 << 64) - 1])))
def test_mark_duplicates_handles_hashes_differing_only_in_low_bits(hashes):
    expected = [value in hashes[:i] for i, value in enumerate(hashes)]
    assert mark_duplicates(np.array(hashes, np.uint64)).tolist() == expected


@property_test_settings
@given(st.lists(st.none() | st.text("ab ,é", max_size=30), max_size=6))
def test_tokenization_respects_text_boundaries(texts):
    batch = Texts.of([text and text.encode() for text in texts])
    words = batch.words("abé".encode(), alone=b",")
    expected = [list(re.finditer("[abé]+|,", text or "")) for text in texts]
    matches = [match for text_matches in expected for match in text_matches]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == [match[0].encode() for match in matches]
    assert list(batch.code_points(words.owners(), words.starts)) == [
        m.start() for m in matches
    ]
    assert range_sums(np.ones(len(words), bool), words.offsets).tolist() == list(
        map(len, expected)
    )
    word_hash_pairs = set(zip((match[0] for match in matches), words.hashes()))
    assert len(word_hash_pairs) == len(dict(word_hash_pairs))


def test_batch_bounds_limit_size_without_splitting_texts():
    texts = pa.array([b"a" * 4, None, b"b" * 4, b"c" * 100, b"d"])
    assert list(batch_bounds(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4, 4])
    ]
    groups = [
        group.tolist()
        for batch, offsets in align_batches_to_groups(batches, ["key"])
        for group in np.split(batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1], [2, 2, 2], [3], [4, 4, 4]]


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_root_is_smallest_connected_node(edges):
    assert find_component_roots(
        30, *np.array(edges, int).reshape(-1, 2).T
    ).tolist() == reference_component_ids(30, edges)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(200, 3))
    probabilities = sigmoid(features @ [2, -1, 0] + 0.5)
    weights = fit_logistic(
        features, probabilities, 1 - probabilities, np.zeros(4), 1e-6
    )
    assert np.allclose(weights, [2, -1, 0, 0.5], atol=0.01)
