"""Parse training text and compute corpus statistics.

Most functions take *examples*: rows with a ``label`` and an array of ``words``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.tokens import (
    char_ngrams,
    hash_bucket,
    label_tokens,
    word_tokens,
    words_digest,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_row_number, top_n_per_group
from tillmark.operators.staging import partition_for_fan_out, pin
from tillmark.settings import LABEL_PREFIX

USABLE = "usable"


def parse_lines(lines: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Parse ``line_text`` and add ``status``, ``label`` and ``words`` columns.

    A line is ``usable`` if it has exactly one label. Otherwise its status is ``empty``,
    ``no_label`` or ``many_labels``, and its ``label`` is null.
    """
    text = F.col("line_text")
    label_count = F.size("_labels")
    status = (
        F.when(label_count == 1, USABLE)
        .when(label_count > 1, "many_labels")
        .when(F.size("words") > 0, "no_label")
        .otherwise("empty")
    )
    token_columns = {
        "_labels": label_tokens(text, prefix),
        "words": word_tokens(text, prefix),
    }
    return lines.withColumns(token_columns).select(
        *lines.columns,
        status.alias("status"),
        F.when(label_count == 1, F.get("_labels", 0)).alias("label"),
        "words",
    )


def parse_usable_examples(lines: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Return the usable lines, replacing ``line_text`` with ``label`` and ``words``.

    Both columns come from a generator expression, because Spark would otherwise inline the parsing
    into every downstream filter.
    """
    example = F.when(F.col("status") == USABLE, F.array(F.struct("label", "words")))
    return parse_lines(lines, prefix).select(
        *lines.drop("line_text").columns, F.inline(example)
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the distinct examples, each with its row count in ``copies``.

    Transaction narratives are highly repetitive, so this reduces per-word and per-n-gram work.
    """
    return examples.groupBy("label", "words").agg(F.count("*").alias("copies"))


def explode_ngrams(examples: DataFrame, max_n: int) -> DataFrame:
    """Return one row per word n-gram of length 1 to ``max_n``, with ``start``, ``n`` and ``ngram``."""
    remaining = F.size("words") - F.col("start")
    return (
        examples.select("*", F.posexplode("words").alias("start", "_first"))
        .withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_n), remaining)))
        )
        .withColumn(
            "ngram", F.array_join(F.slice("words", F.col("start") + 1, F.col("n")), " ")
        )
        .drop("_first")
    )


def count_ngrams_by_line(examples: DataFrame, max_n: int, *keys: str) -> DataFrame:
    """Count the ``occurrences`` of each n-gram per line, where ``keys`` identify a line."""
    return (
        explode_ngrams(examples, max_n)
        .groupBy(*keys, "ngram", "n")
        .agg(F.count("*").alias("occurrences"))
    )


def count_ngrams_by_label(examples: DataFrame, max_n: int) -> DataFrame:
    """Return the length ``n``, ``occurrences`` and ``line_count`` of each n-gram per label."""
    texts = deduplicate_examples(examples).withColumn(
        "text", words_digest(F.col("words"))
    )
    texts = partition_for_fan_out(texts, "text", "label")
    counts_by_text = count_ngrams_by_line(texts, max_n, "text", "label", "copies")
    return counts_by_text.groupBy("label", "ngram", "n").agg(
        F.sum(F.col("occurrences") * F.col("copies")).alias("occurrences"),
        F.sum("copies").alias("line_count"),
    )


def count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word and the lines containing it, per label."""
    words = F.col("words")
    exploded = examples.select(
        "label",
        F.size(words).alias("length"),
        F.posexplode(F.concat(words, F.array_distinct(words))).alias("index", "word"),
    )
    is_occurrence = F.col("index") < F.col("length")
    return exploded.groupBy("label", "word").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("line_count"),
    )


def count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word."""
    words = examples.select(F.explode("words").alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def vocabulary(examples: DataFrame) -> DataFrame:
    """Return each word with its counts and a zero-based ``word_index`` by descending frequency."""
    totals = (
        count_words_by_label(examples)
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("label_count"),
        )
    )
    return with_row_number(
        totals, [F.desc("occurrences"), "word"], "word_index", start=0
    )


def build_hashed_features(
    examples: DataFrame, key: str, max_n: int, num_buckets: int
) -> DataFrame:
    """Build sparse features for each line: its distinct n-grams with counts and hash buckets."""
    return count_ngrams_by_line(
        partition_for_fan_out(examples, key), max_n, key
    ).select(
        key,
        "ngram",
        F.col("occurrences").cast("int").alias("occurrences"),
        hash_bucket(F.col("ngram"), num_buckets).alias("bucket"),
    )


def count_subwords(examples: DataFrame, min_n: int, max_n: int) -> DataFrame:
    """Count the ``occurrences`` of each character n-gram and the distinct words containing it.

    Words are aggregated first, so each distinct word is split into n-grams only once.
    """
    exploded = (
        count_word_occurrences(examples)
        .withColumn("pieces", char_ngrams(F.col("word"), min_n, max_n))
        .select(
            "occurrences",
            F.size("pieces").alias("length"),
            F.posexplode(F.concat("pieces", F.array_distinct("pieces"))).alias(
                "index", "char_ngram"
            ),
        )
    )
    is_occurrence = F.col("index") < F.col("length")
    return exploded.groupBy("char_ngram").agg(
        F.sum(F.when(is_occurrence, F.col("occurrences"))).alias("occurrences"),
        F.count_if(~is_occurrence).alias("word_count"),
    )


def filter_frequent_labels(examples: DataFrame, min_label_count: int) -> DataFrame:
    """Keep the examples whose label has at least ``min_label_count`` lines."""
    if min_label_count <= 1:
        return examples
    frequent_labels = (
        examples.groupBy("label").count().filter(F.col("count") >= min_label_count)
    )
    return lookup_join(examples, frequent_labels.select("label"), "label", "left_semi")


def prune_rare_labels_and_words(
    examples: DataFrame, key: str, min_count: int, min_label_count: int
) -> DataFrame:
    """Drop lines with rare labels and remove rare words from the rest, using pre-pruning counts.

    Returns ``key``, ``label``, the remaining ``words`` and the number of ``dropped_words``.
    """
    frequent_words = count_word_occurrences(examples).filter(
        F.col("occurrences") >= min_count
    )
    lines = filter_frequent_labels(examples, min_label_count)
    tokens = lines.select(key, F.explode("words").alias("word"))
    rare_words = (
        lookup_join(
            tokens, frequent_words, "word", "left_anti", key_counts=F.col("occurrences")
        )
        .groupBy(key)
        .agg(F.collect_set("word").alias("rare"))
    )
    without_rare = F.filter("words", lambda word: ~F.array_contains("rare", word))
    retained_words = F.when(F.isnull("rare"), F.col("words")).otherwise(without_rare)
    return (
        lookup_join(lines, rare_words, key, "left")
        .select(
            key,
            "label",
            retained_words.alias("words"),
            F.size("words").alias("all_words"),
        )
        .withColumn("dropped_words", F.col("all_words") - F.size("words"))
        .drop("all_words")
    )


def drop_rare_words(examples: DataFrame, min_count: int) -> DataFrame:
    """Return ``label`` and ``words``, removing words that occur fewer than ``min_count`` times."""
    if min_count <= 1:
        return examples.select("label", "words")
    keyed = examples.withColumn("_wording", words_digest(F.col("words")))
    return prune_rare_labels_and_words(
        keyed, "_wording", min_count, min_label_count=1
    ).select("label", "words")


def find_discriminative_words(examples: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` words per label, by the Dice coefficient of word and label line sets."""
    words_with_sentinel = F.array_append(
        F.array_distinct("words"), F.lit(None).cast("string")
    )
    line_counts = pin(
        examples.select("label", F.explode(words_with_sentinel).alias("word"))
        .groupBy("label", "word")
        .agg(F.count("*").alias("shared_lines"))
    )
    pair_counts = line_counts.filter(F.col("word").isNotNull())
    label_counts = line_counts.filter(F.col("word").isNull()).select(
        "label", F.col("shared_lines").alias("label_lines")
    )
    word_counts = pair_counts.groupBy("word").agg(
        F.sum("shared_lines").alias("word_lines")
    )
    scored = lookup_join(
        lookup_join(pair_counts, word_counts, "word"), label_counts, "label"
    ).withColumn(
        "score",
        2 * F.col("shared_lines") / (F.col("label_lines") + F.col("word_lines")),
    )
    top_words = top_n_per_group(scored, ["label"], [F.desc("score"), "word"], top_n)
    return top_words.select("label", "place", "word", "shared_lines", "score")


def count_out_of_vocabulary_words(
    requests: DataFrame, examples: DataFrame, key: str, period: str
) -> DataFrame:
    """Count the request ``words`` that do not occur in ``examples``, per ``period``.

    ``blind_requests`` counts the requests with no in-vocabulary words.
    """
    tokens = requests.select(key, period, F.explode_outer("words").alias("word"))
    counts_by_request = (
        lookup_join(tokens, count_word_occurrences(examples), "word", "left")
        .groupBy(key, period)
        .agg(F.count("word").alias("words"), F.count("occurrences").alias("known"))
    )
    word_count = F.sum("words")
    oov_count = F.sum(F.col("words") - F.col("known"))
    return counts_by_request.groupBy(period).agg(
        F.count("*").alias("requests"),
        word_count.alias("word_count"),
        oov_count.alias("unseen_words"),
        F.try_divide(oov_count, word_count).alias("unseen_rate"),
        F.count_if(F.col("known") == 0).alias("blind_requests"),
    )
