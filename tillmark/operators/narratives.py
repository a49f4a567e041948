"""Profile how cleaning changes narratives and which remain ambiguous for a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.cleaning import CLEANING_STEPS, fill_missing
from tillmark.operators.labeling import CLEAN_NARRATIVE_COL, with_clean_narrative


def audit_cleaning_steps(payments: DataFrame) -> DataFrame:
    """Report the rows changed by each cleaning step and the total text length before and after."""
    texts = payments.select(fill_missing(F.col("tr_description")).alias("text_0"))
    step_metrics = []
    for step_number, step in enumerate(CLEANING_STEPS, start=1):
        before = F.col(f"text_{step_number - 1}")
        after = F.col(f"text_{step_number}")
        texts = texts.withColumn(f"text_{step_number}", step(before))
        step_metrics.append(
            F.struct(
                F.lit(step_number).alias("step"),
                F.count_if(before != after).alias("rows_changed"),
                F.coalesce(F.sum(F.length(before)), F.lit(0)).alias("chars_before"),
                F.coalesce(F.sum(F.length(after)), F.lit(0)).alias("chars_after"),
            )
        )
    return texts.agg(F.array(*step_metrics).alias("reports")).select(
        F.inline("reports")
    )


def count_clean_variants(payments: DataFrame) -> DataFrame:
    """Count ``rows`` and distinct ``raw_variants`` per merchant and cleaned narrative.

    Duplicate narratives are aggregated first, so each is cleaned only once per merchant.
    """
    raw_counts = payments.groupBy("tr_merchant", "tr_description").count()
    return (
        with_clean_narrative(raw_counts)
        .groupBy("tr_merchant", CLEAN_NARRATIVE_COL)
        .agg(
            F.sum("count").alias("rows"),
            F.count("tr_description").alias("raw_variants"),
        )
    )


def summarize_cleaning_effect(payments: DataFrame) -> DataFrame:
    """Return each merchant's raw and cleaned variant counts and most frequent cleaned narrative."""
    row_count = F.col("rows")
    is_empty = F.col(CLEAN_NARRATIVE_COL) == ""
    most_frequent = F.min(
        F.when(~is_empty, F.struct((-row_count).alias("rank"), CLEAN_NARRATIVE_COL))
    )
    return (
        count_clean_variants(payments)
        .groupBy("tr_merchant")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("raw_variants").alias("raw_variants"),
            F.count("*").alias("clean_variants"),
            F.sum(F.when(is_empty, row_count).otherwise(0)).alias("empty_rows"),
            most_frequent[CLEAN_NARRATIVE_COL].alias("top_narrative"),
            F.max(F.when(is_empty, 0).otherwise(row_count)).alias("top_rows"),
        )
    )


def find_shared_narratives(payments: DataFrame) -> DataFrame:
    """Return cleaned narratives shared by multiple merchants, with the most frequent merchant."""
    row_count = F.col("rows")
    top_merchant = F.min(F.struct((-row_count).alias("rank"), "tr_merchant"))
    return (
        count_clean_variants(payments)
        .groupBy(CLEAN_NARRATIVE_COL)
        .agg(
            F.count("*").alias("merchants"),
            F.sum(row_count).alias("row_count"),
            top_merchant["tr_merchant"].alias("top_merchant"),
            (F.sum(row_count) - F.max(row_count)).alias("other_rows"),
        )
        .filter(F.col("merchants") > 1)
    )
