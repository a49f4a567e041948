"""A scorer trained on weak labels separates prose from low-quality text."""

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, external_data_dir, collect_sorted_rows
from tests.llm.corpus import by_id, create_documents_df, generate_prose
from tillmark.llm import jobs
from tillmark.llm.quality import (
    drop_low_quality,
    fit_label_model,
    fit_quality_model,
    score_quality,
)


def _generate_low_quality_text(seed):
    words = generate_prose(seed, 60).split()
    variants = [
        [f"{word}%%" for word in words],
        [f"{word.upper()}!?" for word in words],
        [f"{word} /" for word in words],
        words[1:2] * 60,
    ]
    return " ".join(variants[seed % len(variants)])


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = np.where(rng.random(100_000) < 0.8, 1, -1)
    is_correct, has_vote = rng.random((2, len(y_true), 5)) < [[accuracies], [[0.7] * 5]]
    votes = y_true[:, None] * np.where(is_correct, 1, -1) * has_vote
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [model.prose_share, *model.accuracies], [0.8, *accuracies], atol=0.015
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == (y_true > 0))
    assert (
        np.mean((model.posterior(votes) >= 0.5) == (y_true > 0))
        > majority_vote_accuracy
    )


def test_drops_unseen_low_quality_text_and_keeps_prose_of_any_length(spark):
    train_texts = [generate_prose(n, 10 + n) for n in range(200)] + [
        _generate_low_quality_text(n) for n in range(40)
    ]
    model = fit_quality_model(
        create_documents_df(spark, train_texts + [generate_prose(0, 50)] * 120),
        sample_rows=250,
    )
    good = ["Yes.", "Tane romi.", generate_prose(500, 40), generate_prose(501, 30_000)]
    bad = [
        None,
        "",
        " \n",
        *map(_generate_low_quality_text, range(100, 104)),
        f"{generate_prose(1, 200)} {'spam ' * 300_000}",
    ]
    docs = create_documents_df(spark, good + bad)
    scored_df = score_quality(docs, model)
    assert [row.kept for row in by_id(scored_df)] == [True] * len(good) + [False] * len(
        bad
    )
    assert collect_sorted_rows(drop_low_quality(docs, model)) == list(enumerate(good))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_keeps_all_documents_of_a_clean_corpus(spark):
    docs = create_documents_df(spark, [generate_prose(n, 1 + n) for n in range(80)])
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 80


def test_predictions_match_held_out_labels(spark):
    data_dir = external_data_dir("sf0.01")
    scored_df = jobs.rate_quality(spark, data_dir).join(
        jobs.load(spark, data_dir, "labels"), "doc_id"
    )
    retention_rate = dict(
        collect_sorted_rows(
            scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.1
