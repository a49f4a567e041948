"""Predefined corpus jobs, each applying one operator to a full table in a data directory.

Each job returns one result row per document or vector.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.decontamination import find_contamination
from tillmark.llm.embedding_dedup import cluster_by_embedding
from tillmark.llm.language import fit_language_models, identify_language
from tillmark.llm.mixing import Weights, plan_mix
from tillmark.llm.pii import find_pii, fit_pii_model
from tillmark.llm.pii_patterns import PATTERN_KINDS
from tillmark.llm.quality import fit_quality_model, score_quality
from tillmark.llm.sharding import assign_shards
from tillmark.llm.simhash import cluster_by_simhash
from tillmark.llm.token_counts import count_tokens, read_byte_ranks, read_word_pieces
from tillmark.llm.toxicity import fit_toxicity_model, score_toxicity
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import ensure_min_partitions
from tillmark.sources.tables import read_table, get_table_path

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Non-alphanumeric ASCII characters. The ranges include A-Z, so text must be lowercased first.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def load(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Load a table from the data directory, selecting the given columns (all by default)."""
    return read_table(spark, get_table_path(data_dir, table)).select(*columns or "*")


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being prose and whether to keep it. Uses no labels."""
    docs = _load_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the training split."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_held_out()
    )
    models = fit_language_models(docs.filter(~F.col("held_out")))
    return identify_language(docs, models).drop("text", "lang")


def count_word_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document.

    ``vocabulary`` is the path to a word piece list or a ``.tiktoken`` rank file. It defaults to a
    multilingual vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    pieces = (
        read_byte_ranks(path) if path.suffix == ".tiktoken" else read_word_pieces(path)
    )
    return count_tokens(_load_documents(spark, data_dir), pieces).drop("text")


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(_load_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a digest of matched item ids and spans to remove."""
    benchmark = load(spark, data_dir, "benchmark", "item_id", "text")
    return find_contamination(_load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("spans"), "start", "end").alias("removal_spans"),
    )


REPORT_CONTAMINATION_SQL = rf"""
WITH split AS (
    SELECT *, list_transform(runs, lambda run: regexp_extract(run, '[^{_SEPARATORS}]+')) AS words
    FROM (SELECT doc_id, item_id, regexp_extract_all(
                     translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                     '[{_SEPARATORS}]*[^{_SEPARATORS}]+') AS runs
          FROM (SELECT doc_id, text FROM documents
                UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark))),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
               range(greatest(len(words) - 9, 1)),
               lambda skip: array_to_string(words[skip + 1:skip + 10], ' '))) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0),
placed AS (
    SELECT doc_id, place, word, sum(length(run)) OVER in_order AS stop,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, generate_subscripts(runs, 1) AS place, unnest(runs) AS run,
                 unnest(words) AS word
          FROM split WHERE doc_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT doc_id, place, width, array_to_string(ahead[:width], ' ') AS phrase
          FROM placed JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead))
    JOIN windows USING (width, phrase)),
spans AS (
    SELECT doc_id, count(*) AS words, min(stop - length(word)) AS start, max(stop) AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
          FROM placed SEMI JOIN hits USING (doc_id, place))
    GROUP BY doc_id, span)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(ids, '')) AS items_sha256,
       hit IS NOT NULL AS contaminated, coalesce(cuts, '') AS removal_spans
FROM split
LEFT JOIN (SELECT doc_id, sum(words) AS hit, string_agg(start || ':' || stop ORDER BY start) AS cuts
           FROM spans GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(DISTINCT item_id) AS items,
                  string_agg(DISTINCT item_id ORDER BY item_id) AS ids
           FROM hits GROUP BY doc_id) USING (doc_id)
WHERE doc_id IS NOT NULL
"""


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models fitted on the training split.

    A document with multiple labels is treated as toxic if any of them is toxic.
    """
    docs = _load_documents(spark, data_dir).withColumn("held_out", _is_held_out())
    labels = load(spark, data_dir, "labels", "doc_id", "toxic").filter(~_is_held_out())
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(lookup_join(docs, doc_labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted", "margin"
    )


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking those with cosine similarity >= 0.93."""
    vectors = ensure_min_partitions(
        load(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    )
    return cluster_by_embedding(vectors, label_col="label").drop("embedding", "label")


def report_personal_data(
    spark: SparkSession, data_dir: str, labelled: DataFrame | str = "labelled_spans"
) -> DataFrame:
    """Report the PII in each document, using patterns and a tagger trained on ``labelled``.

    ``labelled`` is a DataFrame in the format ``fit_pii_model`` expects, or the name of such a table
    in the data directory. The per-kind counts and ``base_sha256`` cover pattern matches only.
    ``spans`` lists every detection as ``kind:start:end``, and ``n_tagged`` counts those added by
    the tagger.
    """
    labelled = (
        load(spark, data_dir, labelled) if isinstance(labelled, str) else labelled
    )
    detections = find_pii(_load_documents(spark, data_dir), fit_pii_model(labelled))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_tagged"),
    )


def plan_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Assign each document a shard and slot, with a checksum for readers to verify its text.

    The sharding strategy (``law``) is ``bytes``: shards are balanced by size. Assignment is not
    key-based, so ``grown_shard`` (the document's shard if one more were added) is always null.
    """
    docs = _load_documents(spark, data_dir)
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return assign_shards(with_checksum, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def plan_source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the number of words each document contributes to the source mix, including repeats."""
    plan = plan_mix(
        load(spark, data_dir, "documents", "doc_id", "text", "source"), weights
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def _load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_min_partitions(
        load(spark, data_dir, "documents", "doc_id", "text", *extra_cols)
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout by id. Null ids yield null and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
