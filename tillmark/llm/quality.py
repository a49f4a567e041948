"""Classify documents as prose or junk using weak supervision, without labelled data.

Heuristic labelling functions vote on each document or abstain. Expectation-maximisation estimates
their accuracies from their agreement where they overlap (Dawid and Skene, 1979; Ratner et al.,
2016). The resulting probabilities are soft labels for a linear classifier over hashed word
features, which also scores the documents on which the labellers abstain or disagree.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.functions.vectors import to_column, to_matrix
from tillmark.llm.batches import (
    NON_ASCII_BYTES,
    WHITE_SPACE,
    Texts,
    all_bytes_except,
    hash_slots,
    map_texts,
    hash_combine,
    range_sums,
    mark_duplicates,
    struct_array,
)
from tillmark.llm.columns import AliasedTable
from tillmark.llm.fitting import fit_logistic, sigmoid

# Bit flags for byte classes. Non-ASCII bytes count as lowercase letters.
SMALL = 1
CAPITAL = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16

_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[list(WHITE_SPACE)] = 0
_BYTE_CLASSES[list(string.ascii_lowercase.encode() + NON_ASCII_BYTES)] = SMALL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = DIGIT
_BYTE_CLASSES[list(b".,;:!?'\"()-")] = PUNCTUATION

# Prior on labeller accuracy, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10

_L2_PENALTY = 0.01


class WordFeatures:
    """Per-word features for a batch of texts, used by the labellers and the classifier.

    Expensive features that only one of the two needs are computed lazily.
    """

    def __init__(self, texts: Texts) -> None:
        self.words = words = texts.words(all_bytes_except(WHITE_SPACE))
        self._openers = words.offsets[:-1][words.counts() > 0]
        classes = np.frombuffer(texts.data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
        self.kinds = np.bitwise_or.reduceat(classes, words.starts)
        self.last_byte = np.frombuffer(texts.data, np.uint8)[words.ends - 1]
        first = classes[words.starts]
        last = classes[words.ends - 1]
        second_last = classes[words.ends - 2] * (words.ends - words.starts > 1)
        self._edge_kinds = first, second_last, last

        self.lettered = self.kinds & (SMALL | CAPITAL) > 0
        self.shouted = (self.kinds & (SMALL | CAPITAL) == CAPITAL) & (second_last > 0)
        self.with_symbol = self.kinds & SYMBOL > 0
        self.with_marks = np.minimum(second_last, last) >= PUNCTUATION

        self._hashes = hashes = words.hashes()
        prev_hashes = self.before(hashes)
        self.stuttered = hashes == prev_hashes
        self.seen_run = mark_duplicates(
            hash_combine(words.owners(), hashes, prev_hashes, self.before(prev_hashes))
        )

        is_plain = self.lettered & ~(self.shouted | self.with_symbol | self.with_marks)
        self.flowing = is_plain & ~self.before(~is_plain) & ~self.stuttered

    @cached_property
    def shape(self) -> np.ndarray:
        """A hash of the byte classes in each word and at its boundaries."""
        return hash_combine(self.kinds, *self._edge_kinds)

    @cached_property
    def seen_word(self) -> np.ndarray:
        """Whether each word has occurred earlier in its text."""
        return mark_duplicates(hash_combine(self.words.owners(), self._hashes))

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling in zero for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self._openers] = 0
        return shifted

    def share(self, values: np.ndarray) -> np.ndarray:
        """Return the mean over each text's words, or zero for a text without words."""
        return range_sums(values, self.words.offsets) / self.words.counts().clip(min=1)

    def feature_slots(self, hash_bits: int) -> list[np.ndarray]:
        """Return the hashed feature indices of each word."""
        features = [
            (self.shape,),
            (self.kinds, self.before(self.kinds)),
            (self.last_byte,),
            (self.stuttered, self.seen_run),
        ]
        return [hash_slots(hash_bits, i, *parts) for i, parts in enumerate(features)]


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes based on the fraction of a text's words that it flags."""

    name: str
    flawed: Callable[[WordFeatures], np.ndarray]
    junk_above: float
    prose_below: float = 0.0
    min_words: int = 5

    def votes(self, features: WordFeatures) -> np.ndarray:
        """Return one vote per text: 1 (prose), -1 (junk) or 0 (abstain)."""
        flagged_ratio = features.share(self.flawed(features))
        vote = (flagged_ratio < self.prose_below).astype(np.int8) - (
            flagged_ratio > self.junk_above
        )
        return vote * (features.words.counts() >= self.min_words)


LABELLERS = (
    Labeller(
        "broken flow", lambda word: ~word.flowing, 0.7, prose_below=0.4, min_words=1
    ),
    Labeller("symbols", lambda word: word.with_symbol, 0.3),
    Labeller("piled-up marks", lambda word: word.with_marks, 0.3),
    Labeller("shouting", lambda word: word.shouted, 0.5),
    Labeller("words without letters", lambda word: ~word.lettered, 0.35, min_words=20),
    Labeller(
        "not just letters", lambda word: word.kinds >= DIGIT, 0.5, 0.3, min_words=20
    ),
    Labeller("stuttering", lambda word: word.stuttered, 0.3),
    Labeller("repeated phrases", lambda word: word.seen_run, 0.5, 0.1, min_words=20),
    Labeller("few different words", lambda word: word.seen_word, 0.85, min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose, and each labeller's accuracy when it does not abstain."""

    prose_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of prose for each row of votes."""
        probs = np.append(self.accuracies, self.prose_share)
        log_odds = np.log(probs / (1 - probs))
        return sigmoid(votes @ log_odds[:-1] + log_odds[-1])


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed word features, and the label model used to train it."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is prose, or 0 for a text without words."""
        features = WordFeatures(texts)
        slots = features.feature_slots(len(self.weights).bit_length() - 1)
        log_odds = (
            features.share(sum(self.weights[slot] for slot in slots)) + self.intercept
        )
        return sigmoid(log_odds) * (features.words.counts() > 0)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, num_iterations: int = 200
) -> LabelModel:
    """Estimate labeller accuracies from the distinct vote combinations and their document counts.

    Labellers are assumed to be no worse than chance, which determines which class is prose.
    """
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    total_votes = counts @ (votes != 0)
    for _ in range(num_iterations):
        prose_counts = counts * model.posterior(votes)
        correct_votes = prose_counts @ (votes > 0) + (counts - prose_counts) @ (
            votes < 0
        )
        accuracies = (
            (correct_votes + _PRIOR_RIGHT) / (total_votes + _PRIOR_VOTES)
        ).clip(0.5, 0.999)
        model = LabelModel((prose_counts.sum() + 1) / (counts.sum() + 2), accuracies)
    return model


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_rows: int = 6000,
    hash_bits: int = 10,
    seed: int = 0,
    text_col: str = "text",
) -> QualityModel:
    """Train a quality classifier on the corpus.

    Labeller accuracies are estimated from the votes on all documents, collected to the driver as
    one count per vote combination. The classifier is fitted on at most ``sample_rows`` distinct
    texts, collecting ``2 ** hash_bits`` feature values for each. Texts on which every labeller
    abstains, such as null and empty ones, are ignored. With no usable training data, the model
    keeps every text that contains a word.
    """
    texts_df = docs.select(text_col).toDF("text")

    def apply_labellers(word_features: WordFeatures) -> pa.Array:
        return to_column(
            np.column_stack([labeller.votes(word_features) for labeller in labellers])
        )

    def label_and_featurize(batch: Texts) -> pa.Array:
        word_features = WordFeatures(batch)
        return struct_array(
            votes=apply_labellers(word_features),
            features=_feature_frequencies(word_features, hash_bits),
        )

    votes_expr = map_texts(
        lambda batch: apply_labellers(WordFeatures(batch)), "binary", "text"
    )
    vote_counts = (
        texts_df.groupBy(votes_expr.alias("votes")).count().toArrow().sort_by("votes")
    )
    votes = to_matrix(vote_counts["votes"], len(labellers))
    counts = vote_counts["count"].to_numpy() * votes.any(axis=1)
    label_model = fit_label_model(votes, counts)

    sample_key = uniform("quality", seed, "text")
    candidates_df = texts_df.filter(
        sample_key < sample_rows / max(1, int(counts.sum()))
    ).distinct()
    example_expr = map_texts(
        label_and_featurize, "votes binary, features binary", "text"
    )
    examples_df = candidates_df.select(
        sample_key.alias("draw"), example_expr.alias("seen")
    ).select("draw", "seen.*")
    sample = examples_df.orderBy("draw").limit(sample_rows).toArrow()
    votes = to_matrix(sample["votes"], len(labellers))
    prose_prob = label_model.posterior(votes)
    has_vote = votes.any(axis=1)
    features = to_matrix(sample["features"], 1 << hash_bits)
    prior = np.zeros((1 << hash_bits) + 1)
    coefs = fit_logistic(
        features, prose_prob * has_vote, (1 - prose_prob) * has_vote, prior, _L2_PENALTY
    )
    return QualityModel(coefs[:-1], float(coefs[-1]), label_model)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of prose) and ``kept`` (whether it meets the threshold).

    Texts are never truncated, and no shuffle is needed. Identical texts get the same score. Null,
    empty and blank texts score 0. Short texts are not penalized.
    """
    table, scored_df = _with_quality_score(docs, model, text_col)
    return table.restore(scored_df, "score", kept=F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, unchanged."""
    table, scored_df = _with_quality_score(docs, model, text_col)
    return table.restore(scored_df.filter(F.col("score") >= threshold))


def _with_quality_score(
    docs: DataFrame, model: QualityModel, text_col: str
) -> tuple[AliasedTable, DataFrame]:
    table = AliasedTable(docs, text=text_col)
    score = map_texts(lambda texts: pa.array(model.scores(texts)), "double", "text")
    return table, table.rows.withColumn("score", score)


def _feature_frequencies(features: WordFeatures, hash_bits: int) -> pa.Array:
    """Return the fraction of each text's words that have each hashed feature."""
    word_counts = features.words.counts()
    text_indices = features.words.owners()
    feature_counts = np.zeros((len(word_counts), 1 << hash_bits), np.float32)
    for slots in features.feature_slots(hash_bits):
        np.add.at(feature_counts, (text_indices, slots), 1)
    return to_column(
        feature_counts / word_counts.clip(min=1).astype(np.float32)[:, None]
    )
