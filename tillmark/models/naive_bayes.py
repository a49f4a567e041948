"""Multinomial naive Bayes with add-one smoothing, implemented with aggregations and joins."""

from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.models.bayes_scoring import BroadcastScorer, JoinScorer, select_scorer
from tillmark.models.store import ModelRun
from tillmark.operators.corpus import filter_frequent_labels, count_word_occurrences
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import StagedDataFrame, pin, stage
from tillmark.settings import TrainerSettings

COUNTS_SCHEMA = "label string, word string, count bigint"


def count_words(examples: DataFrame) -> DataFrame:
    """Return the model's sufficient statistics: the ``count`` of each word per label.

    The row with a null word holds the label's example count. Counts are additive across inputs.
    """
    words_with_null = F.array_append("words", F.lit(None).cast("string"))
    exploded = examples.select("label", F.explode(words_with_null).alias("word"))
    return exploded.groupBy("label", "word").count()


def compute_label_totals(counts: DataFrame) -> DataFrame:
    """Return each label's word count (``label_words``) and example count (``label_lines``)."""
    is_example_count = F.col("word").isNull()
    count = F.col("count")
    return counts.groupBy("label").agg(
        F.sum(F.when(is_example_count, 0).otherwise(count)).alias("label_words"),
        F.sum(F.when(is_example_count, count)).alias("label_lines"),
    )


def build_model_rows(
    counts: DataFrame, labels: DataFrame | StagedDataFrame
) -> DataFrame:
    """Return the ``word_count`` of each label and word, joined with the label's columns."""
    words = counts.filter(F.col("word").isNotNull()).withColumnRenamed(
        "count", "word_count"
    )
    return lookup_join(words, labels, "label")


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model stored as a label table and a word table."""

    FAMILY = "naive_bayes"

    labels: DataFrame
    """``label``, ``log_prior``, and ``log_unseen`` for vocabulary words not seen with the label."""
    words: DataFrame
    """``label``, ``word``, ``word_count`` and ``log_likelihood``, with the label's columns."""
    settings: TrainerSettings = TrainerSettings()
    shortlist: int | None = None
    """If set, use join-based scoring and try this many candidate labels per word first. Otherwise
    only models with very many labels use joins. Affects scoring time, never results."""

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: TrainerSettings = TrainerSettings()
    ) -> "NaiveBayes":
        """Train on rows with ``label`` and ``words``, dropping rare labels and words.

        Only unigram features are used, which the returned model's settings reflect.
        """
        counts = count_words(filter_frequent_labels(examples, settings.min_label_count))
        if settings.min_count > 1:
            rare_words = count_word_occurrences(examples).filter(
                F.col("occurrences") < settings.min_count
            )
            counts = lookup_join(counts, rare_words, "word", "left_anti")
        return cls.from_counts(pin(counts), settings)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, settings: TrainerSettings = TrainerSettings()
    ) -> "NaiveBayes":
        """Build the model from the materialized output of ``count_words``."""
        num_examples, vocab_size = counts.agg(
            F.sum(F.when(F.col("word").isNull(), F.col("count"))),
            F.count_distinct("word"),
        ).first()
        smoothed_total = F.greatest(F.col("label_words") + vocab_size, F.lit(1))
        labels = stage(
            compute_label_totals(counts).select(
                "label",
                F.log(F.col("label_lines") / F.lit(num_examples)).alias("log_prior"),
                (-F.log(smoothed_total)).alias("log_unseen"),
            )
        )
        log_likelihood = (F.log1p("word_count") + F.col("log_unseen")).alias(
            "log_likelihood"
        )
        words = build_model_rows(counts, labels).select(
            "label", "word", "word_count", "log_prior", log_likelihood, "log_unseen"
        )
        return cls(
            labels.frame, words, replace(settings, word_ngrams=1, max_char_ngram=0)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``score`` to rows with ``words``, considering all labels."""
        return self._scorer.predict(df)

    def save(self, run: ModelRun) -> None:
        """Save the model to a run directory."""
        metadata = {"settings": asdict(self.settings)}
        run.save_model(self.FAMILY, metadata, labels=self.labels, words=self.words)

    @classmethod
    def load(cls, run: ModelRun) -> "NaiveBayes":
        """Load a saved model."""
        metadata, tables = run.load_model(cls.FAMILY)
        return cls(**tables, settings=TrainerSettings(**metadata.get("settings", {})))

    @cached_property
    def _scorer(self) -> BroadcastScorer | JoinScorer:
        return select_scorer(self.labels, self.words, self.shortlist)
