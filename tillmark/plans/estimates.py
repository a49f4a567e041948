"""Jobs that compute approximate statistics from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import sketches
from tillmark.plans.inputs import load_logged_accuracy, load_training_examples
from tillmark.settings import TrainerSettings
from tillmark.sources.tables import load_payments
from tillmark.sources.workspace import TemporaryWorkspace, Workspace


def approx_heavy_merchants(
    spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter merchants without computing an exact count for every merchant."""
    payments = load_payments(spark, data_dir, "tr_merchant")
    return sketches.find_heavy_hitters(payments, "tr_merchant", share, error)


def approx_distinct_narratives(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate each merchant's distinct narrative count."""
    workspace = workspace or TemporaryWorkspace(spark)
    payments = load_payments(
        spark, data_dir, "tr_merchant", "tr_description", "posted_at"
    )
    monthly_sketches = workspace.store(
        sketches.build_monthly_narrative_sketches(payments), "narrative_sketches"
    )
    return sketches.estimate_distinct_narratives(monthly_sketches)


def approx_ngram_cardinality(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Estimate n-gram cardinality by length, to help choose the n-gram length and bucket count."""
    examples = load_training_examples(spark, data_dir, settings)
    return sketches.estimate_ngram_cardinality(
        examples, settings.word_ngrams, settings.buckets
    )


def approx_accuracy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-merchant accuracy for each run without a full sort."""
    return sketches.estimate_accuracy_quantiles(
        load_logged_accuracy(spark, data_dir), ["run_id"]
    )
