"""Test spherical cap filter decoding and embedding deduplication against brute-force search."""

import math

import numpy as np
import pytest

from tests.helpers import limits, collect_sorted_rows
from tests.llm.corpus import by_id, reference_component_ids
from tillmark.llm import jobs
from tillmark.llm.cap_filters import CapFilters
from tillmark.llm.embedding_dedup import cluster_by_embedding
from tillmark.llm.sign_sketches import (
    find_first_similar,
    max_hamming_distance,
    sketch_matrix,
)
from tillmark.sources.tables import create_small_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _generate_vectors_at_cosine(unit_vectors, cosines, rng):
    """Generate a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = _normalize_rows(
        noise - unit_vectors * np.vecdot(noise, unit_vectors)[:, None]
    )
    return unit_vectors * cosines + orthogonal * np.sqrt(1 - cosines**2)


@pytest.mark.parametrize("dim", [5, 100])
def test_decode_returns_all_directions_above_threshold(dim):
    filters = CapFilters(codes=1, blocks=3, words=12, passed=6)
    unit_vectors = _normalize_rows(np.random.default_rng(0).normal(size=(300, dim)))
    projections, codebooks = filters.code(0, dim)
    codeword_indices = np.indices((12, 12, 12)).reshape(3, -1)
    directions = np.concatenate(
        [codebook[:, indices] for codebook, indices in zip(codebooks, codeword_indices)]
    )
    assert np.allclose(np.linalg.norm(directions, axis=0), 1, atol=1e-5)
    expected = np.argwhere(
        unit_vectors @ np.hstack(projections) @ directions >= filters.threshold(dim)
    )
    assert filters.decode(unit_vectors).T.tolist() == expected.tolist() != []


def test_sketches_accept_similar_pairs_and_reject_cap_false_positives():
    rng = np.random.default_rng(3)
    unit_vectors = _normalize_rows(rng.normal(size=(40_000, 64)))
    paired_vectors = _generate_vectors_at_cosine(
        unit_vectors, np.repeat([0.93, 0.3], 20_000)[:, None], rng
    )
    distances = np.bitwise_count(
        sketch_matrix(unit_vectors, 0) ^ sketch_matrix(paired_vectors, 0)
    ).sum(axis=1)
    assert (
        distances[:20_000].max()
        <= max_hamming_distance(0.93)
        < distances[20_000:].min()
    )
    assert (max_hamming_distance(1.0), max_hamming_distance(-1.0)) == (0, 256)


def test_finds_first_similar_sketch_within_group():
    sketches = np.random.default_rng(4).integers(0, 4, (60, 4)).astype(np.uint64)
    offsets = np.array([0, 1, 3, 10, 60])
    group_ids = np.repeat(np.arange(4), np.diff(offsets))
    is_similar = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2) <= 1
    is_similar &= (group_ids[:, None] == group_ids) & ~np.eye(60, dtype=bool)
    expected = np.where(is_similar.any(axis=1), is_similar.argmax(axis=1), -1)
    assert find_first_similar(sketches, offsets, 1).tolist() == expected.tolist()


def test_high_recall_at_threshold_and_no_false_positives_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = _normalize_rows(rng.normal(size=(1000, 64)))
    cosines = np.repeat([0.93 + 1e-9, 0.93 - 1e-9], 500)[:, None]
    vectors = np.stack(
        [unit_vectors, _generate_vectors_at_cosine(unit_vectors, cosines, rng)], axis=1
    ).reshape(-1, 64)
    rows = [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    link_counts = [
        row.n_links
        for row in by_id(
            cluster_by_embedding(create_small_dataframe(spark, rows, VECTORS_SCHEMA))
        )
    ]
    assert (
        np.mean(link_counts[:1000]) >= 0.98
        and max(link_counts) == 1
        and not any(link_counts[1000:])
    )


@pytest.mark.parametrize("block_rows, broadcast_bytes", [(1000, 1 << 26), (25, 0)])
def test_tight_and_loose_clusters_match_brute_force(spark, block_rows, broadcast_bytes):
    rng = np.random.default_rng(2)
    centroids = _normalize_rows(rng.normal(size=(3, 16)))
    tight_cluster = _generate_vectors_at_cosine(centroids[[0] * 150], 0.999, rng)
    loose_clusters = _generate_vectors_at_cosine(
        centroids[[0, 1, 2] * 50], rng.uniform(0.9, 1, (150, 1)), rng
    )
    vectors = np.concatenate(
        [
            tight_cluster,
            loose_clusters,
            loose_clusters[[0] * 40],
            3 * loose_clusters[:9],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (_normalize_rows(vectors) @ _normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected = zip(
        adjacency.sum(axis=1) - 1,
        reference_component_ids(len(adjacency), np.argwhere(adjacency)),
    )

    vectors_df = create_small_dataframe(
        spark,
        zip(range(len(adjacency)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    filters = CapFilters(codes=30, words=16, passed=2)
    with limits(spark, broadcast_bytes, slice_rows=100, batch_rows=500):
        actual = by_id(
            cluster_by_embedding(
                vectors_df, 0.93, filters, block_rows, label_col="label"
            )
        )
    assert [row[3:5] for row in actual] == list(expected)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_handles_invalid_vectors_and_null_labels_and_ids(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1e-300, 1e-300], 1), (30, [1e300, 1e300], 1), (None, [1.0, 1.0], 1)]
    rows += [(40, [-1.0], 1)] * 2
    create_small_dataframe(spark, rows, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_sorted_rows(jobs.group_similar_vectors(spark, str(tmp_path)))
    expected_linked = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 2, 30, False),
        *[(40, 1, 40, True)] * 2,
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_singletons + expected_linked, key=repr
    )
