"""Jobs that evaluate the model runs in the prediction log.

A logged prediction is correct if its decoded label exactly matches the target. Rows without a
target are excluded, and duplicate rows are counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.labels import decode_label
from tillmark.operators import evaluation
from tillmark.operators.components import find_connected_components
from tillmark.plans import sql
from tillmark.plans.inputs import load_logged_accuracy, count_merchant_rows
from tillmark.sources.tables import load


def merchant_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-merchant accuracy for each run."""
    return load_logged_accuracy(spark, data_dir)


MERCHANT_ACCURACY_SQL = f"""
SELECT run_id, target_merchant, count(*) AS row_count, count(*) FILTER (is_right) AS correct_rows,
       correct_rows / row_count AS accuracy
FROM {sql.CHECKED_PREDICTIONS} GROUP BY run_id, target_merchant
"""


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and five exact quantiles of per-merchant accuracy for each run."""
    per_merchant = load_logged_accuracy(spark, data_dir)
    summary = evaluation.summarize_accuracy(per_merchant, "target_merchant", ["run_id"])
    return summary.drop("row_count", "correct_rows")


ACCURACY_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS merchants, avg(accuracy) AS avg__acc,
       quantile_cont(accuracy, 0.05) AS q_05_acc, quantile_cont(accuracy, 0.25) AS q_25_acc,
       quantile_cont(accuracy, 0.5) AS q_50_acc, quantile_cont(accuracy, 0.75) AS q_75_acc,
       quantile_cont(accuracy, 0.95) AS q_95_acc
FROM ({MERCHANT_ACCURACY_SQL}) GROUP BY run_id
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank training runs by mean per-merchant accuracy and list their effective hyperparameters."""
    runs = load(spark, data_dir, "model_runs", "run_id", "params")
    return evaluation.rank_runs(runs, load_logged_accuracy(spark, data_dir))


RUN_LEADERBOARD_SQL = f"""
SELECT run_id, coalesce(params.lr, 0.1) AS lr, coalesce(params.dim, 100) AS dim,
       coalesce(params.epochs, 5) AS epochs, coalesce(params.word_ngrams, 5) AS word_ngrams,
       coalesce(params.min_count, 1) AS min_count, avg__acc,
       if(avg__acc IS NULL, NULL,
          row_number() OVER (ORDER BY round(avg__acc, 9) DESC NULLS LAST, run_id))::INT AS place
FROM model_runs LEFT JOIN ({ACCURACY_SUMMARY_SQL}) USING (run_id)
"""


def accuracy_by_class_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean accuracy by merchant transaction count, bucketed by powers of ten."""
    class_sizes = count_merchant_rows(spark, data_dir).toDF("target_merchant", "size")
    per_merchant = load_logged_accuracy(spark, data_dir)
    per_bucket = evaluation.accuracy_by_size(
        per_merchant, class_sizes, "target_merchant", ["run_id"]
    )
    return per_bucket.drop("correct_rows")


ACCURACY_BY_CLASS_SIZE_SQL = f"""
SELECT run_id, coalesce(10 ** floor(log10(sizes.row_count)), 0)::BIGINT AS size_band,
       count(*) AS merchants, sum(scores.row_count)::BIGINT AS row_count, avg(accuracy) AS avg__acc
FROM ({MERCHANT_ACCURACY_SQL}) AS scores
LEFT JOIN {sql.MERCHANT_ROW_COUNTS} AS sizes ON tr_merchant = target_merchant GROUP BY 1, 2
"""


def confusion_pairs(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the most frequent misclassifications for each run and target merchant."""
    predictions = load(spark, data_dir, "prediction_log")
    predicted_merchant = decode_label(F.col("predicted_label"))
    return evaluation.top_mistakes(
        predictions, "target_merchant", predicted_merchant, count, ["run_id"]
    )


CONFUSION_PAIRS_SQL = f"""
SELECT run_id, target_merchant, row_number() OVER commonest_first::INT AS place,
       predicted_merchant, row_count, target_share
FROM (SELECT run_id, target_merchant, predicted_merchant, count(*) AS row_count,
             count(*) / sum(count(*)) OVER (PARTITION BY run_id, target_merchant) AS target_share
      FROM {sql.CHECKED_PREDICTIONS} GROUP BY 1, 2, 3)
WHERE predicted_merchant <> target_merchant
WINDOW commonest_first AS (
    PARTITION BY run_id, target_merchant ORDER BY row_count DESC, predicted_merchant)
QUALIFY place <= 3
"""


def confused_merchant_groups(
    spark: SparkSession, data_dir: str, min_rows: int = 2, one_in: int = 10
) -> DataFrame:
    """Group frequently confused merchants as candidates for merging into one class.

    An edge links a target to an incorrect prediction if, across all runs, the pair occurs in at
    least ``min_rows`` rows and at least ``1 / one_in`` of the target's rows. Each group is a
    connected component of this graph.
    """
    predictions = load(spark, data_dir, "prediction_log")
    row_count = F.col("row_count")
    edges = (
        evaluation.mistakes(
            predictions, "target_merchant", decode_label(F.col("predicted_label"))
        )
        .filter((row_count >= min_rows) & (row_count * one_in >= F.col("target_rows")))
        .select(
            F.col("target_merchant").alias("a"), F.col("predicted_merchant").alias("b")
        )
    )
    return find_connected_components(edges).withColumnRenamed("name", "merchant")


CONFUSED_MERCHANT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT target_merchant AS a, predicted_merchant AS b
    FROM {sql.CHECKED_PREDICTIONS} GROUP BY 1, 2
    QUALIFY a <> b AND count(*) >= 2 AND 10 * count(*) >= sum(count(*)) OVER (PARTITION BY a)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(merchant, other) AS (
    SELECT a, a FROM both_ways UNION SELECT merchant, b FROM reach JOIN both_ways ON other = a)
SELECT merchant, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY merchant
"""
