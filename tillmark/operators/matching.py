"""Match narratives to brands by exact and fuzzy name matching, without a trained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.tokens import normalized_words, normalize_alphanumeric, trigrams
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import top_n_per_group
from tillmark.operators.staging import partition_for_fan_out, pin, stage

# Number of a name's rarest trigrams that a text must contain before the pair is fully scored.
_PREFIX_FILTER_MATCHES = 3


def _count_contained(substrings: Column, text: Column) -> Column:
    return F.size(F.filter(substrings, lambda substring: F.contains(text, substring)))


def compute_own_name_closeness(payments: DataFrame) -> DataFrame:
    """Summarize, per merchant, the fraction of its name's trigrams found in its narratives.

    Names with fewer than three alphanumeric characters have no trigrams and are excluded.
    """
    name = F.col("name")
    text = F.col("text")
    closeness = F.col("closeness")
    containment = _count_contained(F.col("pieces"), text) / F.size("pieces")
    return (
        payments.select(
            "tr_merchant",
            normalize_alphanumeric(F.col("tr_merchant")).alias("name"),
            normalize_alphanumeric(F.col("tr_description")).alias("text"),
        )
        # Most narratives contain the full name, so skip trigram generation for those rows.
        .withColumn(
            "pieces",
            F.when(text.contains(name), F.array(name)).otherwise(trigrams(name)),
        )
        .withColumn("closeness", F.when(F.length(name) >= 3, containment))
        .groupBy("tr_merchant")
        .agg(
            F.count(closeness).alias("row_count"),
            F.avg(closeness).alias("mean_closeness"),
            F.count_if(closeness == 1).alias("full_rows"),
            F.count_if(closeness == 0).alias("zero_rows"),
        )
        .filter(F.col("row_count") > 0)
    )


def brand_mentions(
    df: DataFrame, key: str, text_col: str, merchants: DataFrame
) -> DataFrame:
    """Return the ``key``, ``merchant_id`` and earliest ``first_word`` position of full-name matches.

    Name lengths are indexed by first word, and only phrases of those lengths are looked up. A word
    that starts many names, such as "the", therefore costs no more than any other.
    """
    words = F.col("words")
    names = merchants.select(
        "merchant_id", normalized_words(F.col("merchant_name")).alias("words")
    )
    lengths_by_first_word = names.groupBy(F.get(words, 0).alias("word")).agg(
        F.collect_set(F.size(words)).alias("lengths")
    )
    positions = df.select(key, normalized_words(F.col(text_col)).alias("words")).select(
        key, words, F.posexplode_outer(words).alias("index", "word")
    )
    start_position = F.col("index") + 1
    length = F.col("length")
    phrases = (
        lookup_join(positions, lengths_by_first_word, "word")
        .withColumn("length", F.explode("lengths"))
        .select(
            key,
            start_position.alias("first_word"),
            F.array_join(F.slice(words, start_position, length), " ").alias("phrase"),
        )
    )
    name_phrases = names.select("merchant_id", F.array_join(words, " ").alias("phrase"))
    return (
        lookup_join(phrases, name_phrases, "phrase")
        .groupBy(key, "merchant_id")
        .agg(F.min("first_word").alias("first_word"))
    )


def match_closest_brand(
    df: DataFrame, text_col: str, merchants: DataFrame, min_closeness: float = 0.5
) -> DataFrame:
    """Add the ``merchant_id`` and ``closeness`` of the merchant name that best matches the text.

    Closeness is the fraction of the name's trigrams found in the text. Ties are broken by most
    shared trigrams, then by lowest id. Both columns are null if no name reaches ``min_closeness``.
    """
    if not 0 < min_closeness <= 1:
        raise ValueError(
            f"min_closeness must lie above 0 and at most 1, not {min_closeness!r}"
        )
    normalized = df.withColumn("_text", normalize_alphanumeric(F.col(text_col)))
    text = F.col("_text")
    shared_count = F.col("shared")
    names = stage(_sort_trigrams_by_frequency(merchants))
    texts = partition_for_fan_out(pin(normalized.select(text).distinct()), "_text")
    text_trigrams = texts.select(text, F.explode(trigrams(text)).alias("gram"))
    prefix_matches = (
        lookup_join(
            text_trigrams, _build_trigram_index(names.frame, min_closeness), "gram"
        )
        .groupBy(text, "merchant_id", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    candidates = (
        lookup_join(prefix_matches, names, "merchant_id")
        .withColumn("shared", _count_contained(F.col("grams"), text))
        .select(
            text,
            "merchant_id",
            shared_count,
            (shared_count / F.size("grams")).alias("closeness"),
        )
        .filter(F.col("closeness") >= min_closeness)
    )
    best_matches = top_n_per_group(
        candidates,
        ["_text"],
        [F.desc("closeness"), shared_count.desc(), "merchant_id"],
        1,
    )
    match_lookup = best_matches.select(text, "merchant_id", "closeness")
    return lookup_join(normalized, match_lookup, "_text", "left").drop("_text")


def _sort_trigrams_by_frequency(merchants: DataFrame) -> DataFrame:
    """Return the ``grams`` of each distinct name, sorted by ascending frequency across names."""
    name_trigrams = (
        merchants.groupBy(normalize_alphanumeric(F.col("merchant_name")).alias("name"))
        .agg(F.min("merchant_id").alias("merchant_id"))
        .select("merchant_id", F.explode(trigrams(F.col("name"))).alias("gram"))
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    return (
        lookup_join(name_trigrams, name_trigrams.groupBy("gram").count(), "gram")
        .groupBy("merchant_id")
        .agg(sorted_trigrams.alias("grams"))
    )


def _build_trigram_index(names: DataFrame, min_closeness: float) -> DataFrame:
    """Build an inverted index of each name's rarest trigrams, with the match count ``needed``.

    ``min_closeness`` bounds how many of a name's trigrams a matching text can be missing. Indexing
    a few more than that (prefix filtering) loses no matches and keeps common trigrams out of the join.
    """
    max_missing = F.floor(F.size("grams") * (1 - min_closeness) + 1e-9).cast("int")
    prefix = F.slice("grams", F.lit(1), max_missing + _PREFIX_FILTER_MATCHES)
    return names.select(
        "merchant_id",
        (F.size(prefix) - max_missing).alias("needed"),
        F.explode(prefix).alias("gram"),
    )
