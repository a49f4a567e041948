"""Train word embeddings from word co-occurrence counts.

Skip-gram training implicitly factorises the word-context pointwise mutual information (PMI) matrix
(Levy and Goldberg, 2014). This module factorises that matrix directly. The text is scanned once to
count co-occurrences, and each step of subspace iteration is a join over those counts. Unlike
``pyspark.ml.feature.Word2Vec``, this never holds the vocabulary on one machine.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.tokens import word_id
from tillmark.functions.vectors import (
    pack_vector,
    random_vector,
    multiply_by_matrix,
    l2_normalize,
    unpack_vector,
)
from tillmark.models.shards import (
    SparseWeightMatrix,
    build_bag_matrix,
    compute_gram_matrix,
)
from tillmark.models.store import ModelRun
from tillmark.models.texts import TEXT_KEY, score_distinct_texts
from tillmark.operators.corpus import count_word_occurrences
from tillmark.operators.joins import lookup_join
from tillmark.operators.staging import pin, stage
from tillmark.session import run_concurrently
from tillmark.settings import TrainerSettings

# Eigenvalues below this fraction of the largest are treated as rounding error.
_NOISE_FLOOR = 1e-12

# Each iteration shrinks the components with small eigenvalues. Whiten the vectors after this many
# iterations, before those components are lost to rounding error.
_PASSES_PER_ROUND = 4

# Minimum weight on the diagonal of the PMI matrix, so that every word gets a vector.
_MIN_SELF_WEIGHT = 0.01


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings, stored as a table of ``word`` and its L2-normalised ``vector``."""

    FAMILY = "word_vectors"

    dim: int
    vectors: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, settings: TrainerSettings = TrainerSettings()
    ) -> "WordVectors":
        """Train on ``words`` using the settings ``dim``, ``window``, ``epochs`` and ``min_count``."""
        dim = settings.dim
        frequent_words = count_word_occurrences(texts).filter(
            F.col("occurrences") >= settings.min_count
        )
        vocab, cooccurrences = run_concurrently(
            texts.sparkSession,
            pin,
            [
                frequent_words.select("word", word_id(F.col("word")).alias("id")),
                _count_cooccurrences(texts, settings.window),
            ],
        )
        ppmi_matrix = SparseWeightMatrix(_compute_positive_pmi(cooccurrences))
        vectors = vocab.select(
            "id", random_vector(F.col("id"), dim, settings.seed).alias("vector")
        )
        for epoch in range(1, settings.epochs):
            vectors = ppmi_matrix.means(vectors, dim)
            if epoch % _PASSES_PER_ROUND == 0 or epoch == settings.epochs - 1:
                vectors = _whiten_vectors(vectors, dim)
        word_vectors = vocab.join(ppmi_matrix.means(vectors, dim), "id")
        vector = unpack_vector(l2_normalize("vector", dim), dim)
        return cls(dim, word_vectors.select("word", vector.alias("vector")))

    def by_id(self) -> DataFrame:
        """Return the packed vectors keyed by word id."""
        vector = pack_vector("vector", self.dim).alias("vector")
        return self.vectors.select(word_id(F.col("word")).alias("id"), vector)

    def embed(self, df: DataFrame) -> DataFrame:
        """Add ``embedding``: the mean vector of a row's in-vocabulary ``words``, or zero if none."""

        def mean_pool(texts: DataFrame) -> DataFrame:
            bag_matrix = build_bag_matrix(
                texts, TEXT_KEY, F.transform("words", word_id)
            )
            return bag_matrix.means(self.by_id(), self.dim).select(
                F.col("id").alias(TEXT_KEY),
                unpack_vector("vector", self.dim).alias("embedding"),
            )

        bags = df.withColumns(
            {"_in_order": F.col("words"), "words": F.sort_array("words")}
        )
        embedded = score_distinct_texts(bags, mean_pool)
        return embedded.withColumn("words", F.col("_in_order")).drop("_in_order")

    def save(self, run: ModelRun) -> None:
        """Save the vectors to a model run."""
        run.save_model(self.FAMILY, {"dim": self.dim}, vectors=self.vectors)

    @classmethod
    def load(cls, run: ModelRun) -> "WordVectors":
        """Load the vectors from a model run."""
        metadata, tables = run.load_model(cls.FAMILY)
        return cls(**metadata, **tables)


def _count_cooccurrences(texts: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences within a window per unordered word pair, weighting closer pairs higher.

    Each word is also paired with itself, with the same weight as its most distant context, so a
    word that only appears alone still has an entry.
    """
    index = F.col("index")
    distance = F.col("distance")
    max_distance = F.least(F.lit(window), F.size("words") - index - 1)
    target_id = word_id(F.col("word"))
    context_id = word_id(F.get("words", index + distance))
    weight = F.when(distance == 0, 1).otherwise(window + 1 - distance)
    return (
        texts.select("words", F.posexplode("words").alias("index", "word"))
        .withColumn("distance", F.explode(F.sequence(F.lit(0), max_distance)))
        .groupBy(
            F.least(target_id, context_id).alias("a"),
            F.greatest(target_id, context_id).alias("b"),
        )
        .agg(F.sum(weight).cast("double").alias("together"))
    )


def _compute_positive_pmi(cooccurrences: DataFrame) -> DataFrame:
    """Return the positive entries of the PMI matrix, with each pair in both directions."""
    context_id = F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    symmetric_pairs = cooccurrences.withColumn(
        "id", F.explode(F.array_distinct(F.array("a", "b")))
    ).select("id", context_id.alias("member"), "together")
    marginals = stage(
        symmetric_pairs.groupBy("id").agg(F.sum("together").alias("total")),
        all=F.sum("total"),
    )
    # The matrix is symmetric, so word and context can be swapped between the two lookup joins.
    conditional_probs = lookup_join(symmetric_pairs, marginals, "id").select(
        F.col("member").alias("id"),
        F.col("id").alias("member"),
        (F.col("together") / F.col("total")).alias("share"),
    )
    pmi = F.log(F.col("share") * F.lit(marginals.metrics["all"]) / F.col("total"))
    min_weight = F.when(F.col("id") == F.col("member"), _MIN_SELF_WEIGHT)
    return (
        lookup_join(conditional_probs, marginals, "id")
        .select("id", "member", F.greatest(pmi, min_weight).alias("weight"))
        .filter(F.col("weight") > 0)
    )


def _whiten_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Project vectors onto their principal axes, by descending eigenvalue, and equalise the scales."""
    vectors = pin(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(compute_gram_matrix(vectors, dim))
    is_significant = eigenvalues > _NOISE_FLOOR * eigenvalues.max()
    whitening_matrix = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )
    return vectors.select(
        "id",
        multiply_by_matrix("vector", whitening_matrix[:, ::-1].copy()).alias("vector"),
    )
