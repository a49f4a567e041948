"""Find the nearest labelled line for each query by the Jaccard similarity of their word sets.

Narratives are short and share a few very common words, so joining queries to lines on single
words would be close to a cross join for a large merchant. Instead, each side enumerates the word
subsets it could share with a match. Among the lines containing a subset, the shortest is the most
similar, so one line per subset is enough and the join does not fan out.

Long texts have too many subsets, so they use locality-sensitive hashing (LSH) on MinHash bands
(Broder, 1997). Within a bucket, a query is compared with a bounded number of lines.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.tokens import words_digest
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import top_n_per_group
from tillmark.operators.staging import pin, ensure_min_partitions, stage

MIN_SIMILARITY = 0.5

# Texts with more shared-vocabulary words than this have too many subsets and use MinHash LSH.
_SHORT_TEXT_WORDS = 8

# A pair at MIN_SIMILARITY collides in at least one band with 98% probability.
_BANDS, _BAND_HASHES = 64, 4

_MAX_BUCKET_LINES = 64


def find_nearest_lines(queries: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the nearest line's ``line_id``, ``label`` and ``similarity``, matching on ``words``.

    All three are null if no line reaches ``MIN_SIMILARITY``. Similarities are exact, as is the
    search among short texts. Pairs involving a long text are found with high probability.
    """
    word_set = F.array_sort(F.array_distinct("words"))
    first_line = F.min(F.struct("line_id", "label"))
    word_sets = (
        examples.groupBy(word_set.alias("words"))
        .agg(first_line.alias("line"))
        .unionByName(
            queries.select(word_set.alias("words")).distinct(), allowMissingColumns=True
        )
    )
    is_long = F.size("shared") > _SHORT_TEXT_WORDS
    staged = stage(
        _filter_to_shared_vocabulary(pin(word_sets)), long_texts=F.count_if(is_long)
    )
    texts = ensure_min_partitions(staged.frame)
    query_sets = texts.filter(F.col("line").isNull()).select("text", "size", "shared")
    line_sets = texts.filter(F.col("line").isNotNull()).select("line", "size", "shared")

    matches = _match_by_subsets(query_sets.filter(~is_long), line_sets.filter(~is_long))
    if staged.metrics["long_texts"]:
        could_match_long = F.size("shared") > _SHORT_TEXT_WORDS * MIN_SIMILARITY
        query_sets = query_sets.filter(could_match_long)
        line_sets = line_sets.filter(could_match_long)
        matches = matches.unionByName(_match_by_lsh(query_sets, line_sets))

    best_matches = _select_best_matches(
        matches.filter(F.col("similarity") >= MIN_SIMILARITY), "text"
    )
    keyed_queries = queries.withColumn("text", words_digest(word_set))
    match_lookup = best_matches.select("text", "line.*", "similarity")
    return lookup_join(keyed_queries, match_lookup, "text", "left").drop("text")


def _min_overlap() -> Column:
    """Return the minimum number of words a text must share with a match."""
    return F.ceil(F.col("size") * MIN_SIMILARITY).cast("int")


def _jaccard(overlap: Column) -> Column:
    return (overlap / (F.col("size") + F.col("line_size") - overlap)).alias(
        "similarity"
    )


def _filter_to_shared_vocabulary(word_sets: DataFrame) -> DataFrame:
    """Keep words used by both queries and lines, rarest first, and each set's original ``size``."""
    is_line = F.col("line").isNotNull()
    occurrences = word_sets.select(
        words_digest(F.col("words")).alias("text"),
        "line",
        F.size("words").alias("size"),
        "words",
    ).select("text", "line", "size", F.explode("words").alias("word"))
    pair_count = F.count_if(is_line).cast("double") * F.count_if(~is_line)
    word_stats = occurrences.groupBy("word").agg(
        pair_count.alias("pairs"), F.count("*").alias("uses")
    )
    return (
        lookup_join(
            occurrences,
            word_stats.filter("pairs > 0"),
            "word",
            key_counts=F.col("uses"),
        )
        .groupBy("text", "line", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("pairs", "word")))["word"].alias(
                "shared"
            )
        )
        .filter(F.size("shared") >= _min_overlap())
    )


def _explode_candidate_subsets(texts: DataFrame) -> DataFrame:
    """Return one row per subset of a text's ``shared`` words that meets the minimum overlap."""
    mask = F.col("mask")
    subset_words = [
        F.when(F.getbit(mask, F.lit(i)) == 1, F.get("shared", i))
        for i in range(_SHORT_TEXT_WORDS)
    ]
    return (
        texts.withColumn(
            "mask", F.explode(F.expr("sequence(1, shiftleft(1, size(shared)) - 1)"))
        )
        .withColumn("common", F.bit_count(mask))
        .filter(F.col("common") >= _min_overlap())
        .withColumn("subset", F.concat_ws(" ", *subset_words))
    )


def _match_by_subsets(query_sets: DataFrame, line_sets: DataFrame) -> DataFrame:
    """Join on word subsets. Similarity is a lower bound, and exact for a query's best match."""
    shortest_lines = top_n_per_group(
        _explode_candidate_subsets(line_sets), ["subset"], ["size", "line.line_id"], 1
    )
    subset_index = shortest_lines.select(
        "subset", "line", F.col("size").alias("line_size")
    )
    matches = lookup_join(
        _explode_candidate_subsets(query_sets), subset_index, "subset"
    )
    return matches.select("text", "line", _jaccard(F.col("common")))


def _match_by_lsh(query_sets: DataFrame, line_sets: DataFrame) -> DataFrame:
    """Match pairs involving a long text, deduplicating on ``shared`` words before the search."""
    key = words_digest(F.col("shared"))
    keyed_queries = query_sets.withColumn("asked", key)
    shortest_lines = top_n_per_group(
        line_sets.withColumn("known", key), ["known"], ["size", "line.line_id"], 1
    )
    lines = stage(
        shortest_lines.withColumnsRenamed({"size": "line_size", "shared": "held"})
    )
    pairs = find_candidate_pairs(
        keyed_queries.select("asked", "shared").distinct(),
        lines.frame.select("known", "held", "line_size"),
    )
    candidates = lookup_join(lookup_join(keyed_queries, pairs, "asked"), lines, "known")
    return candidates.select(
        "text", "line", _jaccard(F.size(F.array_intersect("shared", "held")))
    )


def find_candidate_pairs(query_sets: DataFrame, line_sets: DataFrame) -> DataFrame:
    """Return LSH candidate pairs of query and line keys as ``(asked, known)``.

    Columns are read by position: (key, words) for queries and (key, words, size) for lines.

    In an oversized bucket, queries are paired only with the shortest line, the pivot. Another line
    can only score higher by sharing a word the pivot lacks, so the bucket is split by an extra
    MinHash of those words. This separates near-duplicates quickly without truncating the bucket.
    """
    is_line = F.col("size").isNotNull()
    is_long = F.size("words") > _SHORT_TEXT_WORDS
    texts = line_sets.toDF("key", "words", "size").unionByName(
        query_sets.toDF("key", "words"), True
    )
    texts = pin(
        texts.withColumns({"bands": _band_hashes(F.col("words")), "is_line": is_line})
    )
    # Long lines are candidates for all queries, short lines only for long queries.
    long_query_flags = F.when(is_line & is_long, F.lit([True, False])).otherwise(
        F.array(is_line | is_long)
    )
    postings = (
        texts.select("*", F.explode("bands").alias("band"))
        .withColumn("long_request", F.explode(long_query_flags))
        .select("key", "size", F.xxhash64("band", "long_request").alias("bucket"))
    )
    pairs_by_depth = []
    for depth in count():
        pivot_key = F.min(F.when(is_line, F.struct("size", "key")))["key"]
        buckets = postings.groupBy("bucket").agg(
            F.count("*").alias("texts"),
            F.count("size").alias("lines"),
            pivot_key.alias("pivot"),
        )
        is_oversized = F.col("lines") > _MAX_BUCKET_LINES
        has_both_sides = "lines BETWEEN 1 AND texts - 1"
        matched_postings = lookup_join(
            postings,
            buckets.filter(has_both_sides),
            "bucket",
            key_counts=F.col("texts"),
        )
        members = stage(matched_postings, crowded=F.bool_or(is_oversized))
        candidate_lines = members.frame.filter(
            is_line & (~is_oversized | (F.col("key") == F.col("pivot")))
        )
        line_postings = candidate_lines.select(
            "bucket", "texts", F.col("key").alias("known")
        )
        query_postings = members.frame.filter(~is_line).select(
            "bucket", F.col("key").alias("asked")
        )
        pairs_by_depth.append(
            lookup_join(
                query_postings, line_postings, "bucket", key_counts=F.col("texts")
            )
        )
        if not members.metrics["crowded"]:
            return (
                reduce(DataFrame.union, pairs_by_depth)
                .select("asked", "known")
                .distinct()
            )
        postings = pin(_split_buckets(members.frame.filter(is_oversized), texts, depth))


def _split_buckets(members: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Rebucket each text by the MinHash of its words that are not in the pivot."""
    assignments = members.groupBy(
        "key", F.col("size").isNotNull().alias("is_line")
    ).agg(F.collect_list(F.struct("bucket", "pivot")).alias("places"))
    member_words = assignments.join(texts, ["key", "is_line"]).select(
        "*", F.inline("places")
    )
    lines = texts.filter("is_line").select("key", "words").toDF("pivot", "pivot_words")
    pivots = lines.join(members.groupBy("pivot").count(), "pivot")
    non_pivot_words = F.array_except("words", "pivot_words")
    min_hash = F.array_min(
        F.transform(
            non_pivot_words, lambda word: F.xxhash64("bucket", F.lit(depth), word)
        )
    )
    members_with_pivot = lookup_join(
        member_words, pivots, "pivot", key_counts=F.col("count")
    )
    return members_with_pivot.select("key", "size", min_hash.alias("bucket")).dropna(
        subset="bucket"
    )


def _band_hashes(words: Column) -> Column:
    """Return one hash per MinHash band of a word set. The set must not be empty."""

    @F.arrow_udf("array<bigint>")
    def hash_bands(word_sets: pa.Array) -> pa.Array:
        hashes = word_sets.flatten().to_numpy().view(np.uint64)
        sizes = word_sets.value_lengths().to_numpy()
        starts = sizes.cumsum() - sizes
        band_hashes = np.zeros((_BANDS, len(word_sets)), np.uint64)
        shape = _BANDS, _BAND_HASHES
        multipliers = (
            np.random.default_rng(0).integers(1 << 64, size=shape, dtype=np.uint64) | 1
        )
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_hashes[band] += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(word_sets) + 1, dtype=np.int32) * _BANDS
        return pa.ListArray.from_arrays(offsets, band_hashes.T.ravel().view(np.int64))

    return hash_bands(F.transform(words, lambda word: F.xxhash64(word)))


def _select_best_matches(matches: DataFrame, *keys: str) -> DataFrame:
    return top_n_per_group(matches, keys, [F.desc("similarity"), "line.line_id"], 1)
