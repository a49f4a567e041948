"""Jobs that add class labels to transactions and decode labels to merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.labels import decode_label
from tillmark.operators.labeling import build_label_dictionary, resolve_labels
from tillmark.plans import sql
from tillmark.plans.inputs import publish_labeled_lines, store_labeled_feed
from tillmark.settings import LabeledFolder
from tillmark.sources.tables import load, load_payments
from tillmark.sources.training_text import read_text
from tillmark.sources.workspace import TemporaryWorkspace, Workspace


def label_transactions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite ``labeled_transactions`` with payments, their cleaned text and training lines."""
    return store_labeled_feed(spark, data_dir, workspace or TemporaryWorkspace(spark))


LABEL_TRANSACTIONS_SQL = f"""
SELECT tr_id, tr_date, tr_merchant, tr_description, tr_amount, tr_description_clean,
       {sql.encode_label("tr_merchant")} || ' ' || tr_description_clean AS labeled_line
FROM {sql.CLEAN_PAYMENTS}
"""


def export_labeled_text(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    source: LabeledFolder = LabeledFolder(),
) -> DataFrame:
    """Publish all training lines from ``source`` or the feed and read the text back."""
    workspace = workspace or TemporaryWorkspace(spark)
    return read_text(spark, publish_labeled_lines(spark, data_dir, workspace, source))


EXPORT_LABELED_TEXT_SQL = (
    f"SELECT labeled_line AS line_text FROM ({LABEL_TRANSACTIONS_SQL})"
)


def merchant_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's label, flagging labels that collide or do not round-trip."""
    return build_label_dictionary(load_payments(spark, data_dir, "tr_merchant"))


MERCHANT_LABEL_DICTIONARY_SQL = f"""
SELECT *, {sql.decoded("label")} AS decoded, decoded = tr_merchant AS round_trips,
       count(*) OVER (PARTITION BY label) AS label_merchants
FROM (SELECT tr_merchant, {sql.encode_label("tr_merchant")} AS label FROM {sql.MERCHANT_ROW_COUNTS})
"""


def decode_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged label to a merchant name, both by decoding and by merchant table lookup."""
    predictions = load(spark, data_dir, "prediction_log", "log_id", "predicted_label")
    decoded = predictions.withColumn("decoded", decode_label(F.col("predicted_label")))
    merchants = load(spark, data_dir, "merchants")
    return resolve_labels(decoded, "predicted_label", merchants).drop("predicted_label")


DECODE_PREDICTED_LABELS_SQL = f"""
SELECT log_id, {sql.decoded("predicted_label")} AS decoded, coalesce(matches, 0) AS candidates,
       first_id AS merchant_id, first_name AS merchant_name
FROM prediction_log LEFT JOIN (
    SELECT {sql.encode_label("merchant_name")} AS predicted_label, count(*) AS matches,
           min(merchant_id) AS first_id, arg_min(merchant_name, merchant_id) AS first_name
    FROM merchants GROUP BY 1) USING (predicted_label)
"""
