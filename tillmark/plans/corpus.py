"""Jobs that parse and profile the training corpus. Only lines with exactly one label are usable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import to_month_start
from tillmark.operators import corpus
from tillmark.plans import sql
from tillmark.plans.inputs import load_tokenized_requests, load_training_examples
from tillmark.settings import TrainerSettings
from tillmark.sources.tables import load
from tillmark.sources.workspace import TemporaryWorkspace, Workspace


def read_training_text(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Parse each training line into a label and words, and quarantine invalid lines."""
    workspace = workspace or TemporaryWorkspace(spark)
    parsed = corpus.parse_lines(
        load(spark, data_dir, "training_lines", "line_id", "line_text")
    )
    invalid = parsed.filter(F.col("status") != corpus.USABLE)
    workspace.store(
        invalid.select("line_id", "line_text", "status"), "quarantine/training_lines"
    )
    return parsed.drop("line_text")


READ_TRAINING_TEXT_SQL = f"""
SELECT line_id,
       CASE WHEN len(labels) + len(words) = 0 THEN 'empty' WHEN len(labels) = 0 THEN 'no_label'
            WHEN len(labels) > 1 THEN 'many_labels' ELSE 'usable' END AS status,
       if(len(labels) = 1, labels[1], NULL) AS label, words
FROM {sql.PARSED_LINES}
"""


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary, with word counts and a dense index ordered by frequency."""
    return corpus.vocabulary(load_training_examples(spark, data_dir))


WORD_VOCABULARY_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
       count(DISTINCT label) AS label_count,
       row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index
FROM {sql.WORD_OCCURRENCES} GROUP BY word
"""


def prune_rare_words_and_labels(
    spark: SparkSession, data_dir: str, min_count: int = 2, min_label_count: int = 5
) -> DataFrame:
    """Drop lines with rare labels and remove rare words from the remaining lines."""
    examples = load_training_examples(spark, data_dir)
    pruned = corpus.prune_rare_labels_and_words(
        examples, "line_id", min_count, min_label_count
    )
    kept_text = F.array_join("words", " ").alias("kept_text")
    return pruned.select("line_id", "label", kept_text, "dropped_words")


PRUNE_RARE_WORDS_AND_LABELS_SQL = f"""
SELECT line_id, label,
       coalesce(string_agg(word, ' ' ORDER BY place) FILTER (seen >= 2), '') AS kept_text,
       (count(*) FILTER (seen < 2))::INT AS dropped_words
FROM (SELECT * FROM {sql.EXAMPLES} QUALIFY count(*) OVER (PARTITION BY label) >= 5)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS seen FROM {sql.WORD_OCCURRENCES})
    USING (line_id, label)
GROUP BY line_id, label
"""


def word_ngram_counts(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Count word n-grams, including unigrams, for each label."""
    examples = load_training_examples(spark, data_dir, settings)
    return corpus.count_ngrams_by_label(examples, settings.word_ngrams)


NGRAM_POSITIONS_SQL = f"""
SELECT line_id, label, array_to_string(words[start : start + n - 1], ' ') AS ngram, n::INT AS n
FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS start
      FROM (SELECT *, unnest(range(1, 6)) AS n FROM {sql.EXAMPLES}))
"""

WORD_NGRAM_COUNTS_SQL = f"""
SELECT label, ngram, n, count(*) AS occurrences, count(DISTINCT line_id) AS line_count
FROM ({NGRAM_POSITIONS_SQL}) GROUP BY ALL
"""


def hashed_ngram_features(
    spark: SparkSession, data_dir: str, settings: TrainerSettings = TrainerSettings()
) -> DataFrame:
    """Build sparse features for each line: its n-grams with their counts and hash buckets."""
    examples = load_training_examples(spark, data_dir, settings)
    return corpus.build_hashed_features(
        examples, "line_id", settings.word_ngrams, settings.buckets
    )


def char_ngram_counts(
    spark: SparkSession, data_dir: str, shortest: int = 3, longest: int = 6
) -> DataFrame:
    """Count character n-grams, which help match truncated and abbreviated names."""
    return corpus.count_subwords(
        load_training_examples(spark, data_dir), shortest, longest
    )


CHAR_NGRAM_COUNTS_SQL = f"""
SELECT substring(wrapped, start, n) AS char_ngram, count(*) AS occurrences,
       count(DISTINCT wrapped) AS word_count
FROM (SELECT *, unnest(range(1, length(wrapped) - n + 2)) AS start
      FROM (SELECT '<' || word || '>' AS wrapped, unnest(range(3, 7)) AS n FROM {sql.WORD_OCCURRENCES}))
GROUP BY 1
"""


def top_words_per_label(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most discriminative words for each label."""
    return corpus.find_discriminative_words(
        load_training_examples(spark, data_dir), count
    )


TOP_WORDS_PER_LABEL_SQL = f"""
WITH shared AS (
    SELECT label, word, count(DISTINCT line_id) AS shared_lines
    FROM {sql.WORD_OCCURRENCES} GROUP BY ALL),
scored AS (
    SELECT *, 2 * shared_lines / (label_lines + sum(shared_lines) OVER (PARTITION BY word)) AS score
    FROM shared
    JOIN (SELECT label, count(*) AS label_lines FROM {sql.EXAMPLES} GROUP BY ALL) USING (label))
SELECT label, row_number() OVER (PARTITION BY label ORDER BY score DESC, word)::INT AS place,
       word, shared_lines, score
FROM scored QUALIFY place <= 5
"""


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly out-of-vocabulary rate of requests. A rise signals a need to retrain."""
    requests = load_tokenized_requests(spark, data_dir).withColumn(
        "request_month", to_month_start(F.col("requested_at"))
    )
    examples = load_training_examples(spark, data_dir)
    return corpus.count_out_of_vocabulary_words(
        requests, examples, "request_id", "request_month"
    )


UNSEEN_WORD_RATE_SQL = f"""
WITH requests AS (SELECT *, {sql.tokens("input_text")} AS words FROM narrative_requests),
known AS (
    SELECT request_id, count(*) AS known_words
    FROM (SELECT request_id, unnest(words) AS word FROM requests)
    WHERE word IN (SELECT word FROM {sql.WORD_OCCURRENCES}) GROUP BY ALL)
SELECT {sql.month_start("requested_at")} AS request_month, count(*) AS requests,
       sum(len(words))::BIGINT AS word_count,
       sum(len(words) - coalesce(known_words, 0))::BIGINT AS unseen_words,
       unseen_words / nullif(word_count, 0) AS unseen_rate,
       count(*) - count(known_words) AS blind_requests
FROM requests LEFT JOIN known USING (request_id) GROUP BY 1
"""
