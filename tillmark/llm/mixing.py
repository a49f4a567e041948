"""Upsample and downsample documents so each source reaches its target share of the word count.

Uses only native Spark expressions. Sources are stored as DataFrame rows, so there can be millions
of them, and partial aggregation handles skew when one source holds most of the documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.llm.columns import AliasedTable, word_count
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_row_number, with_running_totals
from tillmark.operators.staging import pin, stage

Weights = DataFrame | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence of numbers assigned
    round-robin to sources in code point order. ``budget`` times the total word count is allocated
    across sources by weight. Each source is capped at ``max_rate`` times its own word count, and
    the excess is redistributed by weight. Each row gets ``floor(rate)`` copies, plus one more with
    probability equal to the fractional part of ``rate``.

    Sampling uses a hash of id, text and seed, so it is deterministic and duplicate rows get the
    same result. Null is treated as a regular source and sorts last. Texts are never truncated;
    null or empty texts have size 0. A source with no words or no positive weight has target 0 and
    produces no copies.
    """
    table = AliasedTable(docs, id=id_col, text=text_col, source=source_col)
    rows = _with_copy_counts(table.rows, weights, budget, max_rate, seed)
    return table.restore(rows, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from ``plan_mix``."""
    table = AliasedTable(docs, id=id_col, text=text_col, source=source_col)
    rows = _with_copy_counts(table.rows, weights, budget, max_rate, seed)
    copy = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return table.restore(rows.withColumn("copy", copy))


def _with_copy_counts(
    docs: DataFrame, weights: Weights, budget: float, max_rate: float, seed: int
) -> DataFrame:
    if not (budget >= 0 and max_rate >= 0):
        raise ValueError("budget and max_rate cannot be negative")
    docs_with_size = docs.withColumn("size", word_count("text"))
    sources = stage(
        docs_with_size.groupBy("source").agg(F.sum("size").alias("source_size")),
        words=F.sum("source_size"),
    )
    target_words = budget * (sources.metrics["words"] or 0)
    rates = _with_rates(
        pin(_with_weights(sources.frame, weights)), target_words, max_rate
    )
    base_copies = F.floor("rate")
    has_extra_copy = uniform("mix", seed, "id", "text") < F.col("rate") - base_copies
    docs_with_rate = lookup_join(docs_with_size, rates, "source", null_safe=True)
    return docs_with_rate.withColumn(
        "copies", base_copies + has_extra_copy.cast("long")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return lookup_join(sources, source_weights, "source", "left", null_safe=True)
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "place", start=0)
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("place") % len(weights)).cast("int")]
    )


def _with_rates(sources: DataFrame, target_words: float, max_rate: float) -> DataFrame:
    """Allocate ``target_words`` by weight, up to each source's cap (non-iterative water-filling).

    Sources reach their caps in order of size-to-weight ratio. For each source, estimate the words
    per unit of weight assuming all earlier sources are capped and the rest share the remaining
    budget. No estimate exceeds the true value and one equals it, so the maximum is exact.
    """
    has_positive_weight = F.nanvl("weight", F.lit(0.0)) > 0
    totals = with_running_totals(
        sources.filter(has_positive_weight),
        [F.col("source_size") / F.col("weight"), "source"],
        words=F.col("source_size"),
        weights=F.col("weight"),
    )
    remaining_words = target_words - max_rate * F.col("words_before")
    remaining_weight = F.greatest(
        F.col("weights_total") - F.col("weights_before"), "weight"
    )
    words_per_weight = (
        totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    allocation = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * float(max_rate)
    )
    target = F.when(has_positive_weight, allocation).otherwise(0.0)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
