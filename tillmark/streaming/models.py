"""Streaming jobs for incremental model training, inference and accuracy monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import to_month_start
from tillmark.functions.labels import decode_label
from tillmark.models.naive_bayes import COUNTS_SCHEMA, count_words
from tillmark.models.serving import load_classifier, name_merchants
from tillmark.models.store import ModelRun
from tillmark.operators.corpus import parse_usable_examples
from tillmark.operators.evaluation import class_accuracy, mean_accuracy
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import stage
from tillmark.sources import files
from tillmark.sources.merging import MergingTable, merge_by_max, merge_by_sum
from tillmark.sources.tables import create_small_dataframe, write_table
from tillmark.sources.workspace import Workspace
from tillmark.streaming.runner import StreamJob


def update_naive_bayes(lines: DataFrame, workspace: Workspace) -> StreamJob:
    """Add word counts from incoming training lines to the stored totals.

    The result can be passed to ``NaiveBayes.from_counts``.
    """
    path = workspace.path("naive_bayes_counts")
    table = MergingTable(
        workspace.spark, path, COUNTS_SCHEMA, merge_by_sum("label", "word")
    )
    writer = parse_usable_examples(lines).writeStream.foreachBatch(
        lambda batch_df, batch_id: table.apply(count_words(batch_df), batch_id)
    )
    return StreamJob(workspace, "naive_bayes_counts", writer, table.read)


def predict(requests_df: DataFrame, workspace: Workspace, run: ModelRun) -> StreamJob:
    """Predict the merchant for each incoming request using the classifier saved under ``run``.

    Each batch overwrites its own partition, so replays are idempotent.
    """
    spark = workspace.spark
    output_path = workspace.path("predictions")
    schema = "request_id bigint, requested_at timestamp_ntz, predicted_merchant string"
    model = load_classifier(run)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = name_merchants(model, batch_df, "input_text")
        write_table(
            predictions_df.select("request_id", "requested_at", "predicted_merchant"),
            f"{output_path}/batch={batch_id}",
        )

    def read_predictions() -> DataFrame:
        if not files.exists(spark, output_path):
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(output_path).drop("batch")

    return StreamJob(
        workspace,
        "predictions",
        requests_df.writeStream.foreachBatch(score_batch),
        read_predictions,
    )


def monitor_accuracy(log: DataFrame, workspace: Workspace) -> StreamJob:
    """Maintain each run's monthly accuracy from a stream of predictions with ground truth.

    An average over merchants is not additive, so per-merchant counts are also stored and used to
    recompute the months affected by each batch.
    """
    group_cols = ["run_id", "scored_month"]
    base_ddl = "run_id string, scored_month date, row_count bigint, correct_rows bigint"
    keep_latest = merge_by_max(*group_cols, order=("row_count",))
    merchant_table, monthly_table = (
        MergingTable(
            workspace.spark, workspace.path(name), f"{base_ddl}, {extra_ddl}", merge
        )
        for name, extra_ddl, merge in (
            (
                "merchant_accuracy",
                "target_merchant string",
                merge_by_sum(*group_cols, "target_merchant"),
            ),
            ("monthly_accuracy", "merchants bigint, avg__acc double", keep_latest),
        )
    )

    def update_accuracy(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = batch_df.withColumn(
            "scored_month", to_month_start(F.col("scored_at"))
        )
        predicted_merchant = decode_label(F.col("predicted_label"))
        counts = stage(
            class_accuracy(
                monthly_df, "target_merchant", predicted_merchant, group_cols
            ),
            since=F.min("scored_month"),
        )
        merchant_table.apply(counts.frame, batch_id)
        recent_df = merchant_table.read().filter(
            F.col("scored_month") >= F.lit(counts.metrics["since"])
        )
        affected_df = lookup_join(
            recent_df,
            counts.frame.select(group_cols).distinct(),
            group_cols,
            "left_semi",
        )
        accuracy_df = affected_df.withColumn(
            "accuracy", F.col("correct_rows") / F.col("row_count")
        )
        monthly_table.apply(mean_accuracy(accuracy_df, group_cols), batch_id)

    writer = log.writeStream.foreachBatch(update_accuracy)
    return StreamJob(workspace, "monthly_accuracy", writer, monthly_table.read)
