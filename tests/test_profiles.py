"""Test similar merchants, card profiles and segments against an in-memory NumPy reference."""

from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import limits, collect_sorted_rows
from tillmark.models.profiles import find_similar_merchants
from tillmark.plans import graph
from tillmark.sources.tables import create_small_dataframe


def _reference_nearest_neighbours(vectors, k):
    normalized = {
        name: np.array(vector) / np.linalg.norm(vector)
        for name, vector in vectors.items()
    }
    for name, unit_vector in sorted(normalized.items()):
        ranked = sorted(
            (-round(unit_vector @ normalized[other], 10), other)
            for other in normalized.keys() - {name}
        )
        for rank, (neg_similarity, other) in enumerate(ranked[:k], 1):
            yield name, rank, other, pytest.approx(-neg_similarity, abs=1e-6)


@pytest.mark.parametrize("merchants", [1, 3, 40])
def test_blockwise_top_k_matches_brute_force_and_breaks_ties_by_name(spark, merchants):
    base_vectors = np.random.default_rng(1).normal(size=(15, 6)).astype(np.float32)
    vectors = {f"shop {n}": base_vectors[n % 15].tolist() for n in range(merchants)}
    vectors_df = create_small_dataframe(
        spark, vectors.items(), "tr_merchant string, vector array<float>"
    )
    with limits(spark, broadcast_bytes=0, slice_rows=70):
        similar_df = find_similar_merchants(vectors_df, 6, 5)
        rows = collect_sorted_rows(
            similar_df.select("tr_merchant", "place", "similar_merchant", "similarity")
        )
    assert sorted(rows) == list(_reference_nearest_neighbours(vectors, 5))


def test_neighbours_profiles_and_segments_use_stored_vectors(
    spark, learnable_tables, workspace
):
    folder = learnable_tables.folder
    neighbours = graph.similar_merchants(spark, folder, workspace).collect()
    vectors = {row.tr_merchant: row.vector for row in neighbours}
    assert sorted(row[:4] for row in neighbours) == list(
        _reference_nearest_neighbours(vectors, 5)
    )

    vectors_by_card = defaultdict(list)
    visits_sql = f"SELECT card_id, tr_merchant FROM ({graph.CARD_VISITS_SQL})"
    for card, merchant in learnable_tables.fetch(visits_sql):
        if merchant in vectors:
            vectors_by_card[card].append(vectors[merchant])
    cards = sorted(
        graph.segment_cards(spark, folder, workspace, relearn=False).collect()
    )
    assert [card[:2] for card in cards] == sorted(
        (card, len(vecs)) for card, vecs in vectors_by_card.items()
    )
    _, _, profiles, segments = map(np.array, zip(*cards))
    assert np.allclose(
        profiles,
        [np.mean(vectors_by_card[card[0]], axis=0) for card in cards],
        atol=1e-5,
    )

    assert set(segments) == set(range(8))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.8 * len(
        cards
    ) * profiles.var(0).sum()
