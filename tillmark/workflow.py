"""End-to-end pipeline from the raw feed to a trained and evaluated classifier."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.models.serving import fit_classifier, load_classifier, name_merchants
from tillmark.models.store import ModelRun
from tillmark.operators.corpus import parse_usable_examples
from tillmark.operators.evaluation import class_accuracy, summarize_accuracy
from tillmark.operators.labeling import CLEAN_NARRATIVE_COL, with_labeled_line
from tillmark.operators.sampling import compute_capped_rates, count_rows_by_class
from tillmark.operators.splitting import balance_and_split, train_part, valid_part
from tillmark.operators.staging import pin, ensure_min_partitions
from tillmark.settings import SamplingSettings, TrainerSettings
from tillmark.sources import files
from tillmark.sources.schemas import PAYMENT_COLUMNS, get_table_schema
from tillmark.sources.tables import (
    ROW_KEY,
    read_table,
    drop_null_merchants,
    write_table,
)
from tillmark.sources.training_text import publish_text, read_text
from tillmark.sources.workspace import Workspace

log = logging.getLogger(__name__)

FINISHED_RUN = "finished_run.json"


@dataclass(frozen=True)
class WorkflowResult:
    """The outputs of a completed workflow run."""

    run: ModelRun
    training_text: str
    per_merchant: DataFrame
    metrics: dict[str, float | int | None]
    """The mean and quantiles of per-merchant accuracy."""


def run_all(
    spark: SparkSession,
    source: str,
    namespace: str,
    home: str,
    run_id: str,
    sampling: SamplingSettings = SamplingSettings(),
    trainer: TrainerSettings = TrainerSettings(),
    fmt: str = "parquet",
    source_fmt: str = "parquet",
) -> WorkflowResult:
    """Ingest, clean, label, sample, split, export, train, predict and evaluate per merchant.

    Each step reads only data written by this call, so rerunning after an interruption cannot mix
    two samples. ``finished_run.json`` in the home folder is a completion marker, cleared first and
    written last: it identifies the run that produced the outputs, or none while they are being
    overwritten. ``fmt`` is the output format and ``source_fmt`` is the format of the feed.
    """
    workspace = Workspace(spark, namespace, home, fmt)
    run = ModelRun(spark, workspace.path("models"), run_id)
    schema = get_table_schema("card_transactions", ["tr_id", *PAYMENT_COLUMNS])
    payments_df = drop_null_merchants(
        read_table(spark, source, schema, source_fmt, keyed=True)
    )
    workspace.check_table("transactions", payments_df.select(*PAYMENT_COLUMNS).schema)
    files.write_note(spark, workspace.path(FINISHED_RUN), "{}")

    lines_df = with_labeled_line(
        ensure_min_partitions(payments_df), trainer.label_prefix
    )
    labeled_df = workspace.store(lines_df, "labeled_transactions")
    workspace.register("labeled_transactions", labeled_df.drop(ROW_KEY).schema)
    workspace.save_table(labeled_df.select(*PAYMENT_COLUMNS), "transactions")
    rates_df = pin(compute_capped_rates(labeled_df, "tr_merchant", sampling))
    sampled_df = balance_and_split(
        labeled_df, "tr_merchant", ROW_KEY, sampling, rates_df
    )
    split_df = workspace.store(
        sampled_df.drop(ROW_KEY), "splits", partition_by=["split"]
    )

    text_path = publish_text(
        train_part(split_df), "labeled_line", workspace.path("training_text"), ".txt"
    )
    fit_classifier(parse_usable_examples(read_text(spark, text_path)), trainer).save(
        run
    )
    predictions_df = name_merchants(
        load_classifier(run), valid_part(split_df), CLEAN_NARRATIVE_COL
    )

    report_df = write_table(
        _build_merchant_report(rates_df, split_df, predictions_df),
        f"{run.path}/accuracy",
    )
    accuracy_df = report_df.withColumnRenamed("valid_rows", "row_count")
    metrics = summarize_accuracy(accuracy_df.dropna(), "tr_merchant").first().asDict()
    run.record("metrics", metrics)
    run_metadata = {
        "run_id": run_id,
        "training_text": text_path,
        "sampling": asdict(sampling),
    }
    files.write_note(spark, workspace.path(FINISHED_RUN), json.dumps(run_metadata))
    log.info("run %s: %s", run_id, metrics)
    return WorkflowResult(run, text_path, report_df, metrics)


def _build_merchant_report(
    rates_df: DataFrame, split_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    source_counts_df = rates_df.withColumnRenamed("row_count", "source_rows")
    sample_counts_df = count_rows_by_class(split_df, "tr_merchant").withColumnRenamed(
        "row_count", "sampled_rows"
    )
    accuracy_df = class_accuracy(
        predictions_df, "tr_merchant", F.col("predicted_merchant")
    )
    return (
        source_counts_df.join(sample_counts_df, "tr_merchant")
        .join(accuracy_df, "tr_merchant", "left")
        .fillna(0, ["row_count", "correct_rows"])
        .select(
            "tr_merchant",
            "source_rows",
            (F.col("sampled_rows") - F.col("row_count")).alias("train_rows"),
            F.col("row_count").alias("valid_rows"),
            "correct_rows",
            "accuracy",
        )
    )
