"""Job that runs the full pipeline, from raw transactions to an evaluated classifier."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.store import generate_run_id
from tillmark.settings import SamplingSettings, TrainerSettings
from tillmark.sources.tables import get_table_path
from tillmark.sources.workspace import TemporaryWorkspace, Workspace
from tillmark.workflow import run_all


def classify_end_to_end(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str | None = None,
    sampling: SamplingSettings = SamplingSettings(),
    trainer: TrainerSettings = TrainerSettings(),
) -> DataFrame:
    """Train and save a model from raw transactions.

    Returns row counts and validation accuracy for each merchant.
    """
    workspace = workspace or TemporaryWorkspace(spark)
    source_path = get_table_path(data_dir, "card_transactions")
    output_args = workspace.namespace, workspace.home, run_id or generate_run_id()
    return run_all(
        spark, source_path, *output_args, sampling, trainer, workspace.fmt
    ).per_merchant
