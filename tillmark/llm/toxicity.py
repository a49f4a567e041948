"""Score toxicity by comparing a toxic and a non-toxic language model.

Both are byte-level interpolated Kneser-Ney models (Kneser and Ney, 1995) of individual words, so
unseen variants of a known slur are still detected. Only the highest-order n-grams are counted per
class. Lower orders use continuation counts shared by both classes, so an expression that is rare
in both is not evidence for either.

A text's topic and language must not determine its score, so each word is counted once per training
text. Since even toxic texts consist mostly of non-toxic words, both classes are also modeled as
mixtures: they differ in the small fraction of words whose stems are drawn from the toxic model.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.draws import uniform
from tillmark.llm.batches import (
    BATCH_BYTES,
    NON_ASCII_BYTES,
    Texts,
    map_texts,
    range_sums,
    concat_ranges,
)
from tillmark.llm.columns import AliasedTable
from tillmark.llm.fitting import fit_logistic
from tillmark.llm.ngrams import (
    BackoffModel,
    Table,
    byte_ngrams,
    count_ngrams,
    suffix_mask,
)

DISCOUNT = 0.75

_WORD_BYTES = string.ascii_lowercase.encode() + NON_ASCII_BYTES

# Smoothing term added to each text's word count, so one unusual word cannot flag a short text.
_NEUTRAL_WORDS = 20

# Fraction of words with a toxic stem in non-toxic and in toxic texts. Their ratio caps the evidence
# that a single word can contribute.
_STEM_FREQUENCIES = (0.00002, 0.001)

_MIN_STEM_LENGTH = 4

# Compensates for the shared lower orders, which let each class partly predict the other's words.
_SHARPNESS = 2.0

# Log-odds are linear in the margin up to about this magnitude, and logarithmic beyond it.
_MARGIN_SCALE = 0.01

_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Two byte-level language models, and the calibration that maps their margin to log-odds."""

    ordinary: BackoffModel
    toxic: BackoffModel
    slope: float = 4.0
    intercept: float = -5.0

    def margins(self, texts: Texts) -> np.ndarray:
        """Return each text's toxic vs. non-toxic log-likelihood ratio, in nats per word."""
        vocab, text_ids, word_ids = _extract_spellings(texts)
        odds = self._stem_odds(vocab)
        ordinary, toxic = (
            np.log(1 - weight + weight * odds) for weight in _STEM_FREQUENCIES
        )
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return range_sums((toxic - ordinary)[word_ids], offsets) / (
            np.diff(offsets) + _NEUTRAL_WORDS
        )

    def _stem_odds(self, vocab: Texts) -> np.ndarray:
        """Return each word's toxic-stem odds, averaged over possible stem lengths and sharpened."""
        ngrams = pa.array(
            byte_ngrams(vocab, len(self.toxic.levels))
        ).dictionary_encode()
        distinct = ngrams.dictionary.to_numpy()
        lengths = np.diff(vocab.offsets)
        # Use fixed point (millionths of a bit) so a word's sums do not depend on preceding words.
        gains = (
            1e6 * (self.ordinary.bits(distinct) - self.toxic.bits(distinct))
        ).astype(np.int64)
        prefix_sums = np.append(0, np.cumsum(gains[ngrams.indices.to_numpy()]))
        log_odds = (
            prefix_sums[1:] - np.repeat(prefix_sums[vocab.offsets[:-1]], lengths)
        ) / 1e6
        min_lengths = lengths.clip(max=_MIN_STEM_LENGTH)
        odds = np.exp2(log_odds.clip(-64, 64))
        odds[
            concat_ranges(vocab.offsets[:-1], vocab.offsets[:-1] + min_lengths - 1)
        ] = 0
        return (
            range_sums(odds, vocab.offsets) / (lengths - min_lengths + 1)
        ) ** _SHARPNESS


def fit_toxicity_model(
    training_df: DataFrame,
    ngram_bytes: int = 5,
    max_ngrams: int = 2_000_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on all rows whose label is 0 (non-toxic) or 1 (toxic).

    Rows with any other label, a null label or a null text are ignored; rows are not deduplicated.
    Scores are calibrated on a 20% holdout using models fitted on the rest, and the final model is
    built from the combined counts. Unless both classes contain words, the model classifies nothing
    as toxic. It stores at most ``max_ngrams`` n-grams; beyond that, the rarest are counted under
    shorter contexts.
    """
    examples = training_df.select(text_col, F.col(label_col).cast("int")).toDF(
        "text", "toxic"
    )
    examples = examples.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    is_holdout = uniform("calibration", 0, "text") < _CALIBRATION_FRACTION
    split_col = F.when(is_holdout, "reserved").otherwise("main")
    counts = count_ngrams(
        examples.withColumn("label", F.concat_ws(" ", split_col, "toxic")),
        lambda texts: _count_spelling_ngrams(texts, ngram_bytes),
        ngram_bytes,
        max_ngrams,
    )

    def build_model(*splits: str) -> ToxicityModel:
        labels = [[f"{name} {toxic}" for name in splits] for toxic in (0, 1)]
        by_class = [
            Table.total([counts[key] for key in keys if key in counts])
            for keys in labels
        ]
        if not all(len(table.keys) for table in by_class):
            by_class = [Table.total(by_class)] * 2
        return ToxicityModel(*build_kneser_ney_models(by_class, ngram_bytes))

    slope, intercept = _calibrate(build_model("main"), examples.filter(is_holdout))
    return replace(build_model("main", "reserved"), slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (a probability), ``predicted`` (1 if score >= 0.5, else 0) and ``margin``.

    Texts are scored without truncation or a shuffle, and identical texts get identical scores. A
    text that is null, empty or has no letters gets margin 0, meaning no evidence for either class.
    """
    table = AliasedTable(docs, text=text_col)
    # Each distinct word is scored once per batch, so larger batches save work.
    margin = map_texts(
        lambda texts: pa.array(model.margins(texts)),
        "double",
        "text",
        batch_bytes=4 * BATCH_BYTES,
    )
    margins_df = table.rows.withColumn("margin", margin)
    score = 1 / (1 + F.exp(-(_scaled_margin() * model.slope + model.intercept)))
    return table.restore(
        margins_df, "margin", score=score, predicted=(score >= 0.5).cast("int")
    )


def build_kneser_ney_models(
    class_counts: list[Table], order: int
) -> list[BackoffModel]:
    """Build a model from each class's n-gram counts, all backing off to shared lower orders."""
    continuations = [Table.total(class_counts)]
    for level in range(order - 1, 0, -1):
        continuations.append(Table.tally(continuations[-1].keys & suffix_mask(level)))
    shared_model = BackoffModel()
    for counts in reversed(continuations[1:]):
        shared_model = _build_interpolated_model(counts, shared_model)
    return [_build_interpolated_model(counts, shared_model) for counts in class_counts]


def _build_interpolated_model(counts: Table, lower_order: BackoffModel) -> BackoffModel:
    """Apply absolute discounting and redistribute the discounted mass using ``lower_order``."""
    contexts, context_ids, num_successors = np.unique(
        counts.keys >> 8, return_inverse=True, return_counts=True
    )
    totals = np.bincount(context_ids, counts.values, len(contexts))
    backoff_weights = DISCOUNT * num_successors / totals
    discounted = (counts.values - DISCOUNT) / totals[context_ids]
    probs = discounted + backoff_weights[context_ids] * np.exp2(
        -lower_order.bits(counts.keys)
    )
    return lower_order.extended(
        Table(counts.keys, probs), Table(contexts, backoff_weights)
    )


def _extract_spellings(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct words, space-terminated, and each occurrence's text and word index.

    Consecutive duplicate words add no evidence and are dropped.
    """
    lowercased = Texts.of(
        [text.decode(errors="replace").lower().encode() for text in texts]
    )
    words = lowercased.words(_WORD_BYTES)
    encoded = words.to_arrow().dictionary_encode()
    vocab = Texts.of(
        [word + b" " for word in encoded.dictionary.to_numpy(zero_copy_only=False)]
    )
    text_ids = words.owners()
    word_ids = encoded.indices.to_numpy()
    is_run_start = np.diff(text_ids << 32 | word_ids, prepend=-1) != 0
    return vocab, text_ids[is_run_start], word_ids[is_run_start]


def _count_spelling_ngrams(texts: Texts, order: int) -> Table:
    vocab, text_ids, word_ids = _extract_spellings(texts)
    deduped_word_ids = Table.tally(text_ids << 32 | word_ids).keys & 0xFFFFFFFF
    doc_freqs = np.bincount(deduped_word_ids, minlength=len(vocab))
    return Table.tally(
        byte_ngrams(vocab, order), np.repeat(doc_freqs, np.diff(vocab.offsets))
    )


def _scaled_margin() -> Column:
    return F.asinh(F.col("margin") / _MARGIN_SCALE)


def _calibrate(model: ToxicityModel, holdout_df: DataFrame) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling on a histogram of holdout margins.

    The model's current coefficients are the prior: a small holdout changes them only slightly, and
    a single-class holdout leaves them unchanged. The slope is kept positive, so the score never
    decreases as the margin grows.
    """
    histogram = (
        score_toxicity(holdout_df, model)
        .groupBy(F.round(_scaled_margin(), 2).alias("bin"))
        .agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0))
        .toArrow()
        .sort_by("bin")
    )
    bins, positives, negatives = (column.to_numpy() for column in histogram.columns)
    coefficients = np.array([model.slope, model.intercept])
    if positives.any() and negatives.any():
        coefficients = fit_logistic(
            bins[:, None], positives, negatives, coefficients, penalty=1.0
        )
    return max(float(coefficients[0]), 0.01), float(coefficients[1])
