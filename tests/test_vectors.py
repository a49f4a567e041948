"""Sharded vector operations match their dense-matrix equivalents. Inline examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import limits, collect_sorted_rows
from tillmark.functions.vectors import pack_vector, unpack_vector
from tillmark.models.shards import SparseWeightMatrix, choose_num_shards
from tillmark.models.softmax import SoftmaxClassifier, feature_ids
from tillmark.models.word_vectors import WordVectors
from tillmark.operators.staging import pin
from tillmark.plans import classification, sql
from tillmark.plans.inputs import resolve_model_run, load_training_examples
from tillmark.settings import LOSSES, TrainerSettings
from tillmark.sources.tables import create_small_dataframe

EXAMPLES_SCHEMA = "label string, words array<string>"


def _reference_probabilities(model, examples_df):
    """Compute each text's label probabilities in NumPy from the collected model weights."""
    vectors = {
        row.id: np.frombuffer(row.vector, "<f4") for row in model.features.collect()
    }
    labels = model.labels.collect()
    output_weights = np.array(
        [np.frombuffer(row.vector, "<f4") for row in labels], float
    )
    probs_by_text = {}
    features_col = feature_ids(F.col("words"), model.settings)
    for words, ids in examples_df.select("words", features_col).collect():
        known_vectors = [
            vectors[feature_id] for feature_id in ids if feature_id in vectors
        ] or [np.zeros(output_weights.shape[1])]
        exp_logits = np.exp(output_weights @ np.mean(known_vectors, axis=0))
        probs_by_text[tuple(words)] = dict(
            zip((row.label for row in labels), exp_logits / exp_logits.sum())
        )
    return probs_by_text


def test_weighted_means_match_dense_matrix_product(spark, any_scale):
    rng = np.random.default_rng(0)
    weights = rng.random((30, 60)) * (rng.random((30, 60)) < 0.2)
    weights[0] = 1  # Include one fully dense row.
    matrix = rng.normal(size=(50, 4))  # The last ten members have no vector.
    entries = [(int(i), int(j), weights[i, j]) for i, j in zip(*weights.nonzero())]
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<float>"
    )

    sparse_weights = SparseWeightMatrix(
        create_small_dataframe(
            spark, entries, "id bigint, member bigint, weight double"
        )
    )
    means_df = sparse_weights.means(
        vectors_df.withColumn("vector", pack_vector("vector", 4)), 4
    )
    actual = [
        vector
        for _, vector in sorted(
            means_df.select("id", unpack_vector("vector", 4)).collect()
        )
    ]
    known_weights = weights[:, :50]
    assert np.allclose(
        actual,
        known_weights @ matrix / known_weights.sum(axis=1, keepdims=True),
        atol=1e-5,
    )


def test_features_include_every_word_and_ngram(spark):
    lengths = (0, 1, 4, 100_000)
    texts_df = create_small_dataframe(
        spark, [("a", list(map(str, range(n)))) for n in lengths], EXAMPLES_SCHEMA
    )
    counts_df = texts_df.select(F.size(feature_ids(F.col("words"), TrainerSettings())))
    assert sorted(collect_sorted_rows(counts_df)) == [
        (sum(max(n - k, 0) for k in range(5)),) for n in lengths
    ]


def test_sharded_training_loss_matches_reference(spark):
    lines = [
        (f"shop {n % 4}", [f"NAME{n % 4}", f"TOWN{n % 7}", str(n)]) for n in range(80)
    ]
    lines += [("shop 0", ["NAME0"])] * 60 + [("shop 1", [])]
    examples_df = create_small_dataframe(spark, lines, EXAMPLES_SCHEMA)
    settings = TrainerSettings(
        dim=16, epochs=2, min_char_ngram=3, max_char_ngram=4, buckets=500
    )
    with limits(spark, broadcast_bytes=1 << 20, slice_rows=200):
        model = SoftmaxClassifier.fit(examples_df, settings)
    probs = _reference_probabilities(model, examples_df)
    expected_loss = np.mean(
        [-np.log(probs[tuple(words)][label]) for label, words in lines]
    )
    assert model.losses[-1] == pytest.approx(expected_loss, rel=1e-4)
    assert model.losses == sorted(model.losses, reverse=True)


@pytest.mark.parametrize("loss", LOSSES)
def test_model_is_independent_of_sharding_block_size_and_parallelism(
    spark, learnable_tables, monkeypatch, loss
):
    examples_df = pin(load_training_examples(spark, learnable_tables.folder))
    train_df = examples_df.filter("line_id % 10 <> 0")
    validation_df = examples_df.filter("line_id % 10 = 0")
    settings = TrainerSettings(dim=64, epochs=4, word_ngrams=2, loss=loss)
    with limits(spark, broadcast_bytes=1 << 30, slice_rows=10**9):
        single_shard_model = SoftmaxClassifier.fit(train_df, settings)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 13)
    with limits(spark, broadcast_bytes=0, slice_rows=1000, batch_rows=200):
        assert choose_num_shards(spark, entries=2 * train_df.count()) >= 13
        multi_shard_model = SoftmaxClassifier.fit(train_df, settings)
    assert multi_shard_model.losses == pytest.approx(
        single_shard_model.losses, rel=1e-3
    )
    is_correct = (F.col("predicted_label") == F.col("label")).cast("int")
    assert (
        multi_shard_model.predict(validation_df).agg(F.avg(is_correct)).first()[0]
        >= 0.7
    )


def test_negative_sampling_scores_labels_independently(spark):
    examples_df = create_small_dataframe(
        spark, [("a", ["A"]), ("a", ["A"]), ("b", ["B"]), ("b", [])], EXAMPLES_SCHEMA
    )
    settings = TrainerSettings(dim=8, epochs=2, loss="negative_sampling", negatives=3)
    model = SoftmaxClassifier.fit(examples_df, settings)
    output_weights = {
        row.label: np.frombuffer(row.vector, "<f4") for row in model.labels.collect()
    }
    vectors = {
        row.id: np.frombuffer(row.vector, "<f4") for row in model.features.collect()
    }
    losses = []
    for row in (
        model.predict(examples_df)
        .select("*", feature_ids(F.col("words"), settings))
        .collect()
    ):
        hidden = sum((vectors[feature_id] for feature_id in row[-1]), np.zeros(8))
        scores = {
            label: 1 / (1 + np.exp(-weights @ hidden))
            for label, weights in output_weights.items()
        }
        assert row.probability == pytest.approx(max(scores.values()), rel=1e-5)
        positive_score = scores.pop(row.label)
        losses.append(-np.log(positive_score) - 3 * np.log1p(-sum(scores.values())))
    assert model.losses[::2] == pytest.approx(
        [4 * np.log(2), np.mean(losses)], rel=1e-4
    )


def test_blockwise_softmax_matches_full_softmax(spark):
    examples_df = create_small_dataframe(
        spark, [(f"shop {n}", [f"NAME{n}"]) for n in range(250)], EXAMPLES_SCHEMA
    )
    with limits(spark, broadcast_bytes=0, slice_rows=200):
        model = SoftmaxClassifier.fit(examples_df, TrainerSettings(dim=32, epochs=1))
        predictions = model.predict(examples_df).collect()
    probs = _reference_probabilities(model, examples_df)
    losses = [-np.log(probs[tuple(row.words)][row.label]) for row in predictions]
    assert model.losses == pytest.approx([np.log(250), sum(losses) / 250], rel=1e-4)
    for row in predictions:
        assert row.predicted_label == row.label
        assert row.probability == pytest.approx(
            max(probs[tuple(row.words)].values()), rel=1e-4
        )


def test_words_with_shared_context_have_similar_vectors(spark, any_scale):
    rng = random.Random(3)
    topics = [[f"{topic}{n}" for n in range(6)] for topic in "abc"]
    texts = [rng.sample(rng.choice(topics), 4) for _ in range(200)] + [[], ["lonely"]]
    texts_df = create_small_dataframe(
        spark, [(words,) for words in texts], "words array<string>"
    )
    vectors = dict(
        collect_sorted_rows(
            WordVectors.fit(texts_df, TrainerSettings(dim=8, epochs=3)).vectors
        )
    )
    assert vectors.keys() == {word for words in texts for word in words}
    for word, vector in vectors.items():
        for other_word, other_vector in vectors.items():
            assert (np.dot(vector, other_vector) > 0.5) == (word[0] == other_word[0])


def test_embeddings_are_mean_vectors_and_cluster_by_label(
    spark, learnable_tables, workspace
):
    tables = learnable_tables
    lines = sorted(tables.fetch(f"SELECT line_id, label, words FROM {sql.EXAMPLES}"))
    embeddings_df = classification.embed_narratives(
        spark, tables.folder, workspace, "words"
    )
    actual = embeddings_df.toArrow().sort_by("line_id").to_pydict()
    assert actual["line_id"] == [line[0] for line in lines]
    assert actual["word_count"] == [len(line[2]) for line in lines]

    saved_vectors = dict(
        WordVectors.load(resolve_model_run(spark, workspace, "words")).vectors.collect()
    )
    means = [
        np.mean([saved_vectors[word] for word in line[2]] or [[0] * 100], axis=0)
        for line in lines
    ]
    assert np.allclose(actual["embedding"], means, atol=1e-5)

    examples_by_text = {
        tuple(line[2]): (line[1], mean) for line, mean in zip(lines, means) if line[2]
    }
    labels, vectors = map(
        np.array, zip(*random.Random(0).sample(list(examples_by_text.values()), 1000))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    same_label = labels[:, None] == labels
    assert (
        similarities[np.triu(same_label, 1)].mean()
        > similarities[~same_label].mean() + 0.2
    )


@pytest.mark.parametrize(
    "job",
    [classification.train_embedding_softmax, classification.train_negative_sampling],
)
def test_validation_accuracy_exceeds_majority_class_baseline(
    spark, learnable_tables, job
):
    lines = learnable_tables.fetch(f"SELECT line_id, label FROM {sql.EXAMPLES}")
    predictions = job(spark, learnable_tables.folder).collect()
    assert sorted(row[:2] for row in predictions) == sorted(lines)
    train_labels = {row.label for row in predictions if row.split == "train"}
    assert all(
        row.predicted_label in train_labels and 0 < row[4] <= 1 for row in predictions
    )
    validation_rows = [row for row in predictions if row.split == "valid"]
    majority_count = max(Counter(row.label for row in validation_rows).values())
    assert (
        sum(row.predicted_label == row.label for row in validation_rows)
        > 2 * majority_count
    )
