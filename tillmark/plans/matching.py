"""Jobs that match narratives to brands and labelled examples without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import matching
from tillmark.operators.neighbours import find_nearest_lines
from tillmark.operators.staging import ensure_min_partitions
from tillmark.plans import sql
from tillmark.plans.inputs import load_tokenized_requests, load_training_examples
from tillmark.sources.tables import load, load_payments


def _trigrams_sql(text: str) -> str:
    cleaned = f"coalesce(lower({sql.replace_all(text, '[^a-zA-Z0-9]', '')}), '')"
    return f"list_distinct([substring({cleaned}, i, 3) FOR i IN range(1, length({cleaned}) - 1)])"


def _phrase_sql(text: str) -> str:
    padded = sql.replace_all(
        f"' ' || replace({text}, '&', ' and ') || ' '", *sql.CLEANING_STEPS["non_alnum"]
    )
    return f"lower({padded})"


def narrative_brand_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trigram similarity between each merchant's name and its raw narratives."""
    payments = load_payments(spark, data_dir, "tr_merchant", "tr_description")
    return matching.compute_own_name_closeness(ensure_min_partitions(payments))


NARRATIVE_BRAND_CLOSENESS_SQL = f"""
SELECT tr_merchant, count(*) AS row_count, avg(closeness) AS mean_closeness,
       count(*) FILTER (closeness = 1) AS full_rows, count(*) FILTER (closeness = 0) AS zero_rows
FROM (SELECT tr_merchant, {_trigrams_sql("tr_merchant")} AS grams,
             len(list_intersect(grams, {_trigrams_sql("tr_description")})) / len(grams) AS closeness
      FROM {sql.PAYMENTS})
WHERE len(grams) > 0 GROUP BY tr_merchant
"""


def find_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every listed brand whose full name appears in a transaction's narrative."""
    feed = load(spark, data_dir, "card_transactions", "tr_id", "tr_description")
    merchants = load(spark, data_dir, "merchants")
    return matching.brand_mentions(
        ensure_min_partitions(feed), "tr_id", "tr_description", merchants
    )


FIND_BRAND_MENTIONS_SQL = f"""
WITH narratives AS MATERIALIZED (
    SELECT DISTINCT tr_id, {_phrase_sql("tr_description")} AS narrative FROM card_transactions),
brands AS MATERIALIZED (SELECT merchant_id, {_phrase_sql("merchant_name")} AS brand FROM merchants)
SELECT tr_id, merchant_id,
       (len(string_split(left(narrative, strpos(narrative, brand)), ' ')) - 1)::INT AS first_word
FROM narratives JOIN brands ON contains(narrative, brand) AND brand <> ' '
"""


def match_listed_merchants(
    spark: SparkSession, data_dir: str, min_closeness: float = 0.5
) -> DataFrame:
    """Fuzzy-match each request to the closest listed brand, even if truncated or concatenated."""
    requests = load(spark, data_dir, "narrative_requests", "request_id", "input_text")
    merchants = load(spark, data_dir, "merchants")
    matched = matching.match_closest_brand(
        requests, "input_text", merchants, min_closeness
    )
    return matched.drop("input_text")


MATCH_LISTED_MERCHANTS_SQL = f"""
WITH brands AS (SELECT merchant_id, {_trigrams_sql("merchant_name")} AS grams FROM merchants),
best AS (
    SELECT request_id, merchant_id, count(*) / size AS closeness
    FROM (SELECT request_id, unnest({_trigrams_sql("input_text")}) AS gram FROM narrative_requests)
    JOIN (SELECT merchant_id, unnest(grams) AS gram, len(grams) AS size FROM brands) USING (gram)
    GROUP BY request_id, merchant_id, size HAVING closeness >= 0.5
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY closeness DESC, count(*) DESC, merchant_id) = 1)
SELECT request_id, merchant_id, closeness FROM narrative_requests LEFT JOIN best USING (request_id)
"""


def nearest_labeled_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and ID of the most similar training line for each request.

    The search is approximate for long texts; ``ALL_PAIRS_NEAREST_LINE_SQL`` gives the exact result.
    """
    nearest = find_nearest_lines(
        load_tokenized_requests(spark, data_dir),
        load_training_examples(spark, data_dir),
    )
    return nearest.select("request_id", "line_id", "label", "similarity")


ALL_PAIRS_NEAREST_LINE_SQL = f"""
WITH asked AS (
    SELECT request_id, list_distinct({sql.tokens("input_text")}) AS words FROM narrative_requests),
known AS (SELECT line_id, label, list_distinct(words) AS words FROM {sql.EXAMPLES}),
best AS (
    SELECT request_id, line_id, label, count(*) / (a + b - count(*)) AS similarity
    FROM (SELECT request_id, len(words) AS a, unnest(words) AS word FROM asked)
    JOIN (SELECT line_id, label, len(words) AS b, unnest(words) AS word FROM known) USING (word)
    GROUP BY request_id, line_id, label, a, b HAVING similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, line_id) = 1)
SELECT request_id, line_id, label, similarity FROM asked LEFT JOIN best USING (request_id)
"""
