"""Shuffle volume and correctness tests for large models and graphs, using synthetic data."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.helpers import (
    limits,
    get_physical_plan,
    measure_shuffle_write,
    collect_sorted_rows,
    write_tables,
)
from tillmark.models import bands, bayes_scoring
from tillmark.models.naive_bayes import NaiveBayes
from tillmark.models.softmax import SoftmaxClassifier
from tillmark.operators import covisits
from tillmark.plans import classification, graph, streams
from tillmark.settings import TrainerSettings
from tillmark.sources.tables import create_small_dataframe

EXAMPLES_SCHEMA = "label string, words array<string>"
EVENT_TIME = datetime(2024, 1, 1)
LINES, WORDS = 600, 12
VECTOR_BYTES = 400


def _generate_shop_lines(seed, vocabulary=300):
    """Generate examples for 20 shops: a name token plus words from a shared Zipfian vocabulary."""
    rng = random.Random(seed)
    words, weights = zip(*((f"w{n}", 1 / (n + 1)) for n in range(vocabulary)))
    return [
        (f"shop{n % 20}", [f"NAME{n % 20}", *rng.choices(words, weights, k=WORDS - 1)])
        for n in range(LINES)
    ]


@pytest.fixture(scope="module")
def shops(tmp_path_factory):
    training, requests = (
        [(shop, " ".join(words)) for shop, words in _generate_shop_lines(seed)]
        for seed in (1, 2)
    )
    payments = requests + requests[:50] * 3
    rows = {
        "training_lines": [
            (n, shop, f"__label__{shop} {text}")
            for n, (shop, text) in enumerate(training)
        ],
        "narrative_requests": [
            (n, EVENT_TIME, text)
            for n, (_, text) in enumerate([*requests, ("", None), ("", "??")])
        ],
        "card_transactions": [
            (n, EVENT_TIME, shop, text, 1.0, 1, EVENT_TIME)
            for n, (shop, text) in enumerate(payments)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shops"), rows)


def test_softmax_training_shuffles_means_instead_of_feature_vectors(spark):
    examples_df = create_small_dataframe(
        spark, _generate_shop_lines(1), EXAMPLES_SCHEMA
    )
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: SoftmaxClassifier.fit(examples_df)
    )
    num_features = LINES * sum(WORDS - n for n in range(5))
    assert 0 < shuffle_bytes < 2 * num_features * VECTOR_BYTES


def _assert_scoring_avoids_cross_join(spark, shops, job, expected_sql):
    with limits(spark, broadcast_bytes=4000, slice_rows=100_000):
        shuffle_rows, _ = measure_shuffle_write(
            spark, lambda: shops.assert_states(expected_sql, job(spark, shops.folder))
        )
    assert 0 < shuffle_rows < 4 * LINES * WORDS


def test_saved_model_evaluation_with_large_vocabulary_shuffles_few_rows(spark, shops):
    _assert_scoring_avoids_cross_join(
        spark,
        shops,
        classification.evaluate_saved_model,
        classification.EVALUATE_SAVED_MODEL_SQL,
    )


@pytest.mark.parametrize("broadcast_bytes", [500_000, 2_000_000])
def test_scoring_with_many_labels_shuffles_few_rows(spark, tmp_path, broadcast_bytes):
    rng, num_labels = random.Random(3), 5100

    def generate_text(shop):
        return " ".join(
            [f"NAME{shop // 3}", *(f"w{rng.randrange(90)}" for _ in range(4))]
        )

    labels = [
        *range(num_labels),
        *(int(num_labels * rng.random() ** 3) for _ in range(2000)),
    ]
    requests = [
        *map(generate_text, labels[::40]),
        *(f"NAME{n}" for n in range(0, 1700, 40)),
        "w1 w1",
        None,
    ]
    rows = {
        "training_lines": [
            (n, "", f"__label__{label} {generate_text(label)}")
            for n, label in enumerate(labels)
        ],
        "narrative_requests": [
            (n, EVENT_TIME, request) for n, request in enumerate(requests)
        ],
    }
    tables = write_tables(tmp_path, rows)
    expected_sql = classification.PREDICT_NAIVE_BAYES_SQL

    def predict():
        tables.assert_states(
            expected_sql, classification.predict_naive_bayes(spark, tables.folder)
        )

    with limits(spark, broadcast_bytes, slice_rows=100_000):
        shuffle_rows, _ = measure_shuffle_write(spark, predict)
    assert 0 < shuffle_rows < 15 * len(labels)


def test_shortlist_predictions_match_reference_sql(spark, tables, monkeypatch):
    monkeypatch.setattr(bayes_scoring, "_MOST_BROADCAST_LABELS", 0)
    original_load = NaiveBayes.load
    monkeypatch.setattr(
        NaiveBayes, "load", lambda run: replace(original_load(run), shortlist=1)
    )
    predictions_df = classification.predict_naive_bayes(spark, tables.folder)
    tables.assert_states(classification.PREDICT_NAIVE_BAYES_SQL, predictions_df)


def test_stream_scoring_with_large_vocabulary_shuffles_few_rows(spark, shops):
    _assert_scoring_avoids_cross_join(
        spark,
        shops,
        streams.stream_predict_merchants,
        streams.STREAM_PREDICT_MERCHANTS_SQL,
    )


def test_small_batch_does_not_shuffle_full_vocabulary(spark):
    lines = [
        (f"shop{n % 20}", [f"w{n}-{k}" for k in range(WORDS)]) for n in range(LINES)
    ]
    batch_df = create_small_dataframe(spark, lines[:5], EXAMPLES_SCHEMA)
    predictions = []
    with limits(spark, broadcast_bytes=8000, slice_rows=100_000):
        model = NaiveBayes.fit(create_small_dataframe(spark, lines, EXAMPLES_SCHEMA))
        model.predict(batch_df).collect()
        shuffle_rows, _ = measure_shuffle_write(
            spark, lambda: predictions.extend(model.predict(batch_df).collect())
        )
    assert len(predictions) == 5 and all(
        row.label == row.predicted_label for row in predictions
    )
    assert 0 < shuffle_rows < LINES


def test_batch_scoring_with_large_vocabulary_shuffles_few_rows(spark, shops):
    _assert_scoring_avoids_cross_join(
        spark,
        shops,
        classification.predict_naive_bayes,
        classification.PREDICT_NAIVE_BAYES_SQL,
    )


def test_softmax_prediction_does_not_replicate_vectors_to_every_shard(spark):
    examples_df = create_small_dataframe(
        spark, _generate_shop_lines(1, vocabulary=4), EXAMPLES_SCHEMA
    )
    model = SoftmaxClassifier.fit(examples_df, TrainerSettings(epochs=1))
    predictions = []
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=250):
        _, shuffle_bytes = measure_shuffle_write(
            spark, lambda: predictions.extend(model.predict(examples_df).collect())
        )
    assert 0 < shuffle_bytes < 4 * model.features.count() * VECTOR_BYTES
    for row, expected in zip(
        sorted(predictions), sorted(model.predict(examples_df).collect()), strict=True
    ):
        assert row[:3] == expected[:3] and row[3] == pytest.approx(
            expected[3], rel=1e-5
        )


@pytest.mark.parametrize("broadcast_bytes", [100_000, 1 << 24])
def test_prediction_shuffles_each_feature_vector_only_once(spark, broadcast_bytes):
    examples_df = create_small_dataframe(
        spark, _generate_shop_lines(1), EXAMPLES_SCHEMA
    )
    predictions = []
    model = SoftmaxClassifier.fit(
        examples_df, TrainerSettings(loss="negative_sampling", epochs=1)
    )
    requests_df = create_small_dataframe(
        spark,
        [*_generate_shop_lines(1)[:400], *_generate_shop_lines(2)[:50]],
        EXAMPLES_SCHEMA,
    )
    with limits(spark, broadcast_bytes, slice_rows=100_000):
        _, shuffle_bytes = measure_shuffle_write(
            spark,
            lambda: predictions.extend(collect_sorted_rows(model.predict(requests_df))),
        )
    assert 0 < shuffle_bytes < 1.5 * model.features.count() * VECTOR_BYTES
    assert predictions == collect_sorted_rows(model.predict(requests_df))


def test_negative_sampling_shuffles_means_instead_of_feature_vectors(spark):
    examples_df = create_small_dataframe(
        spark, _generate_shop_lines(1), EXAMPLES_SCHEMA
    )
    settings = TrainerSettings(loss="negative_sampling")
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: SoftmaxClassifier.fit(examples_df, settings)
    )
    num_features = LINES * sum(WORDS - n for n in range(5))
    assert 0 < shuffle_bytes < 2 * num_features * VECTOR_BYTES


def test_training_with_multiple_shard_groups_matches_single_group(spark, monkeypatch):
    examples_df = create_small_dataframe(
        spark, [*_generate_shop_lines(1), ("shop0", [])], EXAMPLES_SCHEMA
    )
    settings = TrainerSettings(dim=20, epochs=3, buckets=5000)
    baseline_model = SoftmaxClassifier.fit(examples_df, settings)
    monkeypatch.setattr(bands, "_SHARDS_PER_GROUP", 3)
    monkeypatch.setattr(bands, "_STEPS_PER_CHECKPOINT", 1)
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=1000):
        grouped_model = SoftmaxClassifier.fit(examples_df, settings)
        predictions = collect_sorted_rows(
            grouped_model.predict(examples_df).drop("probability")
        )
    assert grouped_model.losses == pytest.approx(baseline_model.losses, rel=1e-4)
    assert predictions == collect_sorted_rows(
        baseline_model.predict(examples_df).drop("probability")
    )
    expected, actual = (
        sorted(model.features.collect()) for model in (baseline_model, grouped_model)
    )
    assert [row.id for row in expected] == [row.id for row in actual]
    weights = (
        np.frombuffer(b"".join(row.vector for row in rows), "<f4")
        for rows in (expected, actual)
    )
    assert np.allclose(*weights, atol=1e-3)


def test_update_across_many_shards_does_not_shuffle_per_feature_sums(spark):
    num_shards = 80
    dim = 32
    features = [-(1 << 63), *range(-500, 1500)]
    rows = [(n, n, features) for n in range(num_shards)]
    lines_df = create_small_dataframe(
        spark, rows, "shard int, line int, features array<bigint>"
    )
    vectors = bands.BandedVectors(lines_df, num_shards, dim, 0)
    initial_means = sorted(vectors.means().collect())
    update_rows = [
        (*row[:2], np.ones(len(row.block) // 4 + 1, "<f4").tobytes())
        for row in initial_means
    ]
    updates_df = create_small_dataframe(
        spark, update_rows, "shard int, band int, block binary"
    )
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: vectors.move(updates_df, inertia=num_shards)
    )
    assert 0 < shuffle_bytes < len(features) * dim
    old, new = (
        np.frombuffer(b"".join(row.block for row in means), "<f4")
        for means in (initial_means, sorted(vectors.means().collect()))
    )
    assert len(new) == num_shards * dim and np.allclose(new - old, 0.5, atol=1e-4)


def test_softmax_trains_on_examples_without_words(spark):
    examples_df = create_small_dataframe(
        spark, [("a", []), ("a", []), ("b", [])], EXAMPLES_SCHEMA
    )
    model = SoftmaxClassifier.fit(examples_df, TrainerSettings(dim=4, epochs=2))
    assert model.losses == pytest.approx([np.log(2)] * 3)
    assert {row.predicted_label for row in model.predict(examples_df).collect()} == {
        "a"
    }


def test_low_activity_cards_are_batched_without_exploding_pairs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    visits = [
        (
            EVENT_TIME + timedelta(hours=12 * rng.randrange(30)),
            f"shop {rng.randrange(9)}",
        )
        for _ in range(400)
    ]
    rows = [
        (n, *visit, None, 1.0, n % 40, EVENT_TIME) for n, visit in enumerate(visits)
    ]
    unpaired_row = (len(rows), EVENT_TIME, "shop 0", None, 1.0, 99, EVENT_TIME)
    tables = write_tables(
        tmp_path, {"card_transactions": [*rows, *rows[:30], unpaired_row]}
    )
    monkeypatch.setattr(covisits, "_PAIRS_AT_ONCE", 25, raising=False)
    edges_df = covisits.build_graph_edges(
        spark.read.parquet(f"{tmp_path}/card_transactions.parquet"), 2
    )
    assert "Generate" not in get_physical_plan(edges_df)
    tables.assert_states(graph.MERCHANT_EDGES_SQL, edges_df)
