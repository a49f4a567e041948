"""Build labelled training lines from payments and resolve labels back to merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.cleaning import clean_narrative
from tillmark.functions.labels import decode_label, encode_label, labeled_line
from tillmark.operators.joins import lookup_join
from tillmark.settings import LABEL_PREFIX

CLEAN_NARRATIVE_COL = "tr_description_clean"


def with_clean_narrative(payments: DataFrame) -> DataFrame:
    """Add ``tr_description_clean``."""
    return payments.withColumn(
        CLEAN_NARRATIVE_COL, clean_narrative(F.col("tr_description"))
    )


def with_labeled_line(payments: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Add ``tr_description_clean`` and ``labeled_line``."""
    return with_clean_narrative(payments).withColumn(
        "labeled_line",
        labeled_line(F.col("tr_merchant"), F.col(CLEAN_NARRATIVE_COL), prefix),
    )


def build_label_dictionary(payments: DataFrame) -> DataFrame:
    """Return each merchant's label, whether it round-trips, and how many merchants share it."""
    merchant = F.col("tr_merchant")
    labeled = (
        payments.select(merchant).distinct().withColumn("label", encode_label(merchant))
    )
    collisions = labeled.groupBy("label").count().filter(F.col("count") > 1)
    decoded = decode_label(F.col("label"))
    return lookup_join(labeled, collisions, "label", "left").select(
        merchant,
        "label",
        decoded.alias("decoded"),
        (decoded == merchant).alias("round_trips"),
        F.coalesce("count", F.lit(1)).alias("label_merchants"),
    )


def resolve_labels(df: DataFrame, label_col: str, merchants: DataFrame) -> DataFrame:
    """Join labels to the merchant table to recover exact names, including hyphens and spacing.

    Adds ``candidates``, the number of merchants with that label, and the ``merchant_id`` and
    ``merchant_name`` of the one with the lowest id.
    """
    merchants_by_label = merchants.groupBy(
        encode_label(F.col("merchant_name")).alias(label_col)
    ).agg(
        F.count("*").alias("candidates"),
        F.min("merchant_id").alias("merchant_id"),
        F.min_by("merchant_name", "merchant_id").alias("merchant_name"),
    )
    return lookup_join(df, merchants_by_label, label_col, "left").fillna(
        0, ["candidates"]
    )
