"""Classifiers train, generalise, and survive a save/load round trip. Generated lines are synthetic."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from tests.helpers import get_physical_plan, collect_sorted_rows, write_tables
from tillmark.models.bayes_scoring import JoinScorer
from tillmark.models.naive_bayes import NaiveBayes
from tillmark.plans import classification, sql
from tillmark.plans.inputs import resolve_model_run
from tillmark.settings import TrainerSettings
from tillmark.sources.tables import load, create_small_dataframe

EXAMPLES_SCHEMA = "label string, words array<string>"
SMALL_TRAINER_SETTINGS = TrainerSettings(dim=16, epochs=3)


def _generate_shop_lines(seed, count):
    """Generate class-imbalanced examples for three shops that share towns and store numbers."""
    rng = random.Random(seed)
    shops = rng.choices(["QUILL BOOKS", "ASH ELM", "NINE STOP"], [12, 3, 1], k=count)
    return [
        (shop, [*shop.split(), rng.choice(["LEEDS", "YORK"]), str(rng.randrange(300))])
        for shop in shops
    ]


def _expected_holdout_count(class_sizes):
    return sum(
        round(rank / max(n - 1, 1), 4) >= 0.9 for n in class_sizes for rank in range(n)
    )


def _decode_label(label):
    return label.replace("__label__", "").replace("-", " ")


def test_naive_bayes_rejects_word_ngram_tuning(spark):
    with pytest.raises(ValueError, match="single words"):
        classification.tune_classifier(spark, "unused", family=NaiveBayes.FAMILY)


def test_word_shared_by_all_labels_does_not_cause_join_explosion(spark, monkeypatch):
    num_labels, candidate_counts = 6000, []
    lines = [
        (f"{n:04}", ["TOWN", f"street{n % 200}", f"name{n // 30}"])
        for n in range(num_labels)
    ]
    original_challengers = JoinScorer.challengers

    def challengers_spy(scorer, terms):
        candidate_counts.append(original_challengers(scorer, terms).count())
        return original_challengers(scorer, terms)

    monkeypatch.setattr(JoinScorer, "challengers", challengers_spy)
    queries = lines[::20] + [("0000", ["TOWN", f"unknown{n}"]) for n in range(300)]
    model = NaiveBayes.fit(create_small_dataframe(spark, lines, EXAMPLES_SCHEMA))
    predictions = model.predict(
        create_small_dataframe(spark, queries, EXAMPLES_SCHEMA)
    ).collect()
    assert len(predictions) == len(queries) and all(
        row[0] == row.predicted_label for row in predictions
    )
    assert 0 < sum(candidate_counts) < 0.01 * len(queries) * num_labels


def test_small_naive_bayes_model_scores_without_a_shuffle(spark):
    examples_df = create_small_dataframe(
        spark, _generate_shop_lines(1, 50), EXAMPLES_SCHEMA
    )
    assert "Exchange" not in get_physical_plan(
        NaiveBayes.fit(examples_df).predict(examples_df)
    )


def test_named_run_loads_saved_model_without_training(spark, workspace, tmp_path):
    requests = [(1, datetime(2024, 1, 1), "#7")]
    data_dir = write_tables(tmp_path, {"narrative_requests": requests}).folder
    with pytest.raises(FileNotFoundError):
        classification.predict_merchants(spark, data_dir, workspace, "named")

    examples_df = create_small_dataframe(
        spark, [("rare", ["7"])] + [("common", ["SHOP"])] * 2, EXAMPLES_SCHEMA
    )
    NaiveBayes.fit(examples_df.union(examples_df)).save(
        resolve_model_run(spark, workspace, "named")
    )
    for clean, merchant in ((False, "common"), (True, "rare")):
        predictions_df = classification.predict_merchants(
            spark, data_dir, workspace, "named", clean
        )
        assert collect_sorted_rows(predictions_df) == [(1, merchant)]


def test_classifier_fits_training_data(spark, tables):
    examples = {
        row[0]: row[1:] for row in tables.fetch(f"SELECT * FROM {sql.EXAMPLES}")
    }
    class_sizes = Counter(label for label, _ in examples.values())
    predictions = collect_sorted_rows(
        classification.train_merchant_classifier(spark, tables.folder)
    )
    assert sorted(row[:2] for row in predictions) == sorted(
        (line_id, row[0]) for line_id, row in examples.items()
    )
    assert {row[2] for row in predictions} <= class_sizes.keys()
    text_predictions = {
        (tuple(examples[line_id][1]), predicted)
        for line_id, _, predicted in predictions
    }
    assert len(dict(text_predictions)) == len(text_predictions)
    is_correct = [
        label == predicted
        for _, label, predicted in predictions
        if class_sizes[label] >= 20
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


@pytest.mark.parametrize(
    "job", [classification.predict_merchants, classification.predict_ngram_softmax]
)
def test_predictions_match_labels_of_discriminative_words(spark, learnable_tables, job):
    tables = learnable_tables
    label_counts_by_word = defaultdict(Counter)
    for label, words in tables.fetch(f"SELECT label, words FROM {sql.EXAMPLES}"):
        for word in set(words):
            label_counts_by_word[word][label] += 1
    keyword_labels = {
        word: label_counts.most_common(1)[0][0]
        for word, label_counts in label_counts_by_word.items()
        if label_counts.total() >= 20
        and max(label_counts.values()) >= 0.95 * label_counts.total()
    }
    requests = tables.fetch(
        f"SELECT request_id, {sql.tokens('input_text')} FROM narrative_requests"
    )
    predictions = collect_sorted_rows(
        job(spark, tables.folder).select("request_id", "predicted_merchant")
    )
    merchant_by_request = dict(predictions)
    assert (
        len(predictions) == len(requests) and None not in merchant_by_request.values()
    )
    expected_labels = {
        key: {keyword_labels[word] for word in words if word in keyword_labels}
        for key, words in requests
    }
    is_correct = [
        merchant_by_request[key] == _decode_label(*labels)
        for key, labels in expected_labels.items()
        if len(labels) == 1
    ]
    assert sum(is_correct) >= 0.7 * len(is_correct) > 0


def test_evaluation_holds_out_ten_percent_per_merchant(spark, learnable_tables):
    merchant_counts = learnable_tables.fetch(
        f"SELECT count(*) FROM {sql.EXAMPLES} JOIN training_lines USING (line_id) "
        "WHERE tr_merchant IS NOT NULL GROUP BY tr_merchant HAVING count(*) > 1"
    )
    metrics = classification.evaluate_classifier(spark, learnable_tables.folder).first()
    assert metrics[:2] == (
        len(merchant_counts),
        _expected_holdout_count(n for (n,) in merchant_counts),
    )
    assert metrics.correct_rows >= 0.6 * metrics.valid_rows
    assert (
        list(metrics[4:]) == sorted(metrics[4:])
        and 0 <= metrics.q_05_acc <= metrics.q_95_acc <= 1
    )


def test_imputes_missing_merchants_from_unambiguous_narratives(spark, tables):
    transactions = tables.fetch(
        f"SELECT tr_id, tr_merchant, {sql.clean_narrative()} FROM card_transactions"
    )
    class_sizes = Counter(row[1] for row in transactions if row[1] is not None)
    counts_by_text = defaultdict(Counter)
    for _, merchant, text in transactions:
        if class_sizes[merchant] >= 100:
            counts_by_text[text][merchant] += 1
    missing = sorted(
        (tr_id, counts_by_text[text])
        for tr_id, merchant, text in transactions
        if merchant is None
    )
    imputed = sorted(
        collect_sorted_rows(classification.fill_missing_merchants(spark, tables.folder))
    )
    assert [row[0] for row in imputed] == [row[0] for row in missing]
    assert all(class_sizes[merchant] >= 100 for _, merchant in imputed)
    is_correct = [
        merchant_counts[merchant] == max(merchant_counts.values())
        for (_, merchant), (_, merchant_counts) in zip(imputed, missing)
        if merchant_counts.total() >= 5
        and max(merchant_counts.values()) >= 0.9 * merchant_counts.total()
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


def test_learning_curve(spark, tables):
    merchant_counts = tables.fetch(
        f"SELECT row_count FROM {sql.MERCHANT_ROW_COUNTS} WHERE row_count >= 100"
    )
    class_sizes = [n for (n,) in merchant_counts]
    train_sizes = [n - _expected_holdout_count([n]) for n in class_sizes]
    curve = sorted(classification.learning_curve(spark, tables.folder).collect())
    assert [point[:4] for point in curve] == [
        (
            max_rows,
            len(class_sizes),
            sum(min(n, max_rows) for n in train_sizes),
            _expected_holdout_count(class_sizes),
        )
        for max_rows in (10, 100, 1000, 5000)
    ]
    assert max(point.avg__acc for point in curve) >= 0.7


def test_softmax_loss_starts_at_uniform_baseline_and_decreases(spark, tables):
    (counts,) = tables.fetch(
        f"SELECT count(*), count(DISTINCT label) FROM {sql.EXAMPLES}"
    )
    curve = collect_sorted_rows(
        classification.train_ngram_softmax(spark, tables.folder)
    )
    assert [point[:3] for point in curve] == [(epoch, *counts) for epoch in range(6)]
    losses = [point[3] for point in curve]
    assert losses[0] == pytest.approx(math.log(counts[1]), rel=1e-9)
    assert 0 <= losses[5] < losses[1] < losses[0]


def test_softmax_returns_a_prediction_for_every_request(spark, odd_tables):
    predictions = collect_sorted_rows(
        classification.predict_ngram_softmax(spark, odd_tables.folder)
    )
    request_ids = odd_tables.fetch("SELECT request_id FROM narrative_requests")
    assert sorted(row[:1] for row in predictions) == sorted(request_ids)
    assert all(
        merchant is not None and 0 < probability <= 1
        for _, merchant, probability in predictions
    )
