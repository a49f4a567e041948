"""Helpers shared by jobs for preparing common inputs and resolving model runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.labels import decode_label
from tillmark.functions.tokens import tokenize
from tillmark.models.serving import fit_classifier
from tillmark.models.store import ModelRun, generate_run_id
from tillmark.operators.corpus import parse_usable_examples
from tillmark.operators.evaluation import class_accuracy
from tillmark.operators.labeling import with_labeled_line
from tillmark.operators.sampling import count_rows_by_class
from tillmark.operators.staging import ensure_min_partitions
from tillmark.settings import LabeledFolder, TrainerSettings
from tillmark.sources.schemas import PAYMENT_COLUMNS
from tillmark.sources.tables import load, load_payments, read_table
from tillmark.sources.training_text import publish_text
from tillmark.sources.workspace import TemporaryWorkspace, Workspace

log = logging.getLogger(__name__)


def resolve_model_run(
    spark: SparkSession, workspace: Workspace | None, run_id: str | None
) -> ModelRun:
    """Return the model run for ``run_id``, defaulting to a temporary workspace and a new ID."""
    return ModelRun(
        spark,
        (workspace or TemporaryWorkspace(spark)).path("models"),
        run_id or generate_run_id(),
    )


def get_or_train_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    run_id: str | None,
    family: str,
) -> ModelRun:
    """Return the given run or, without an ID, a new run with a model fit on the training lines."""
    run = resolve_model_run(spark, workspace, run_id)
    if run_id is None:
        fit_classifier(
            load_training_examples(spark, data_dir), TrainerSettings(family=family)
        ).save(run)
    return run


def store_labeled_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Overwrite ``labeled_transactions`` with the cleaned, labelled feed and return the table."""
    payments = load_payments(spark, data_dir, "tr_id", *PAYMENT_COLUMNS)
    labeled = with_labeled_line(ensure_min_partitions(payments))
    return workspace.save_table(labeled, "labeled_transactions", mostly_text=True)


def publish_labeled_lines(
    spark: SparkSession, data_dir: str, workspace: Workspace, source: LabeledFolder
) -> str:
    """Publish all labelled lines from ``source`` or the feed as text and return the output path."""
    if source.folder:
        source_df = read_table(spark, source.folder, fmt=source.folder_fmt)
    else:
        source_df = store_labeled_feed(spark, data_dir, workspace)
    labeled = source_df.filter(F.col(source.class_col).isNotNull())
    path = publish_text(
        labeled, source.text_col, workspace.path("training_text"), "-all.txt"
    )
    log.info("training text published at %s", path)
    return path


def count_merchant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ``row_count`` per merchant, including duplicate rows."""
    return count_rows_by_class(
        load_payments(spark, data_dir, "tr_merchant"), "tr_merchant"
    )


def load_training_examples(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Load the usable training lines as ``line_id``, ``tr_merchant``, ``label`` and ``words``."""
    return parse_usable_examples(
        load(spark, data_dir, "training_lines"), settings.label_prefix
    )


def load_tokenized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests and tokenize their raw text into ``words``."""
    requests = load(spark, data_dir, "narrative_requests")
    return requests.withColumn("words", tokenize(F.col("input_text"))).drop(
        "input_text"
    )


def load_logged_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run and target merchant from the prediction log."""
    predictions = load(spark, data_dir, "prediction_log")
    predicted_merchant = decode_label(F.col("predicted_label"))
    return class_accuracy(
        predictions, "target_merchant", predicted_merchant, ["run_id"]
    )
