"""Jobs that replay a stored table through a streaming query and return the persisted output.

A rerun on the same workspace resumes from the job's checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.naive_bayes import (
    NaiveBayes,
    compute_label_totals,
    build_model_rows,
)
from tillmark.plans import sql
from tillmark.plans.classification import PREDICT_NAIVE_BAYES_SQL
from tillmark.plans.inputs import get_or_train_run
from tillmark.plans.labels import LABEL_TRANSACTIONS_SQL
from tillmark.sources.workspace import TemporaryWorkspace, Workspace
from tillmark.streaming import feed, models
from tillmark.streaming.runner import replay_table


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the feed as a stream, storing each transaction that has a merchant exactly once."""
    workspace = workspace or TemporaryWorkspace(spark)
    return feed.ingest(
        replay_table(workspace, data_dir, "card_transactions"), workspace
    ).catch_up()


STREAM_INGEST_TRANSACTIONS_SQL = f"""
SELECT DISTINCT tr_id, tr_date, tr_merchant, tr_description, tr_amount FROM {sql.PAYMENTS}
"""


def stream_label_transactions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Clean and label transactions as they arrive, preserving duplicate rows."""
    workspace = workspace or TemporaryWorkspace(spark)
    labeled = feed.label(
        replay_table(workspace, data_dir, "card_transactions"), workspace
    ).catch_up()
    return labeled.select("tr_id", "tr_merchant", "labeled_line")


STREAM_LABEL_TRANSACTIONS_SQL = f"""
SELECT tr_id, tr_merchant, labeled_line FROM ({LABEL_TRANSACTIONS_SQL})
"""


def stream_sample_rates(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain each merchant's running count and capped sampling rate."""
    workspace = workspace or TemporaryWorkspace(spark)
    return feed.sample_rates(
        replay_table(workspace, data_dir, "card_transactions"), workspace
    ).catch_up()


STREAM_SAMPLE_RATES_SQL = f"""
SELECT *, if(row_count < 100, 0, least(1, 5000 / row_count)) AS sample_rate FROM {sql.MERCHANT_ROW_COUNTS}
"""


def stream_daily_merchant_counts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count transactions per merchant and purchase day, updating past days as late data arrives."""
    workspace = workspace or TemporaryWorkspace(spark)
    return feed.daily_counts(
        replay_table(workspace, data_dir, "card_transactions"), workspace
    ).catch_up()


STREAM_DAILY_MERCHANT_COUNTS_SQL = f"""
SELECT tr_date::DATE AS tr_day, tr_merchant, count(*) AS row_count,
       count(*) FILTER (posted_at > tr_date + INTERVAL 24 HOUR) AS late_rows
FROM (SELECT DISTINCT * FROM {sql.PAYMENTS}) WHERE tr_date IS NOT NULL GROUP BY 1, 2
"""


def stream_fixed_sample(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    count: int = 100,
) -> DataFrame:
    """Maintain a random sample of ``count`` transactions per merchant over the whole stream."""
    workspace = workspace or TemporaryWorkspace(spark)
    transactions = replay_table(workspace, data_dir, "card_transactions")
    return feed.fixed_sample(transactions, workspace, count).catch_up()


def stream_update_naive_bayes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Incrementally update a naive Bayes model's counts without retraining from scratch."""
    workspace = workspace or TemporaryWorkspace(spark)
    lines = replay_table(workspace, data_dir, "training_lines")
    counts = models.update_naive_bayes(lines, workspace).catch_up()
    return build_model_rows(counts, compute_label_totals(counts))


STREAM_UPDATE_NAIVE_BAYES_SQL = f"""
SELECT * FROM (SELECT label, word, count(*) AS word_count FROM {sql.WORD_OCCURRENCES} GROUP BY ALL)
JOIN (SELECT label, sum(len(words))::BIGINT AS label_words, count(*) AS label_lines
      FROM {sql.EXAMPLES} GROUP BY ALL) USING (label)
"""


def stream_predict_merchants(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score incoming requests with a saved model; without a run ID, fit naive Bayes first."""
    workspace = workspace or TemporaryWorkspace(spark)
    run = get_or_train_run(spark, data_dir, workspace, run_id, NaiveBayes.FAMILY)
    requests = replay_table(workspace, data_dir, "narrative_requests")
    return models.predict(requests, workspace, run).catch_up()


STREAM_PREDICT_MERCHANTS_SQL = f"""
SELECT request_id, requested_at, predicted_merchant
FROM narrative_requests JOIN ({PREDICT_NAIVE_BAYES_SQL}) USING (request_id)
"""


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Track each run's monthly accuracy on predictions with ground truth, including late data."""
    workspace = workspace or TemporaryWorkspace(spark)
    predictions = replay_table(workspace, data_dir, "prediction_log")
    return models.monitor_accuracy(predictions, workspace).catch_up()


STREAM_ACCURACY_MONITOR_SQL = f"""
SELECT run_id, scored_month, sum(n)::BIGINT AS row_count, sum(hits)::BIGINT AS correct_rows,
       count(*) AS merchants, avg(hits / n) AS avg__acc
FROM (SELECT run_id, {sql.month_start("scored_at")} AS scored_month, target_merchant, count(*) AS n,
             count(*) FILTER (is_right) AS hits
      FROM {sql.CHECKED_PREDICTIONS} GROUP BY ALL)
GROUP BY ALL
"""
