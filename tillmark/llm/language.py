"""Identify a text's language by selecting the language model that compresses it best.

The models use prediction by partial matching (PPM; Cleary and Witten, 1984) with Moffat's escape
method C and full exclusion. Counts are frozen after training, so a text's code length is exact
and independent of previously scored texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.batches import Texts, map_texts, range_sums, struct_array
from tillmark.llm.columns import AliasedTable
from tillmark.llm.ngrams import (
    BackoffModel,
    Table,
    byte_ngrams,
    count_ngrams,
    suffix_mask,
)

UNDETERMINED = "und"

LanguageModels = dict[str, BackoffModel]


def fit_language_models(
    docs: DataFrame,
    context_bytes: int = 3,
    max_ngrams: int = 2_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Fit one context tree per language on the full text of all documents.

    Rows with a null language or null or empty text are ignored; duplicate rows are counted each
    time. The trees have a maximum depth of ``context_bytes`` and at most ``max_ngrams`` leaves in
    total. Above that limit, the rarest branches are pruned to shorter contexts.
    """
    ngram_length = context_bytes + 1
    counts_by_language = count_ngrams(
        docs.select(lang_col, text_col).toDF("label", "text"),
        lambda texts: Table.tally(byte_ngrams(texts, ngram_length)),
        ngram_length,
        max_ngrams,
    )
    return {
        language: build_context_tree(counts, ngram_length)
        for language, counts in counts_by_language.items()
    }


def build_context_tree(counts: Table, ngram_length: int) -> BackoffModel:
    """Build a PPM back-off model from n-gram counts.

    A context's escape count is its number of distinct successor bytes. After an escape those bytes
    are excluded, so the shorter context is renormalized over the remaining bytes.
    """
    model = BackoffModel()
    for level in range(1, ngram_length + 1):
        ngrams = Table.tally(counts.keys & suffix_mask(level), counts.values)
        contexts, context_idx, n_successors = np.unique(
            ngrams.keys >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_idx, ngrams.values) + n_successors
        excluded_mass = np.bincount(context_idx, np.exp2(-model.bits(ngrams.keys)))
        model = model.extended(
            chances=Table(ngrams.keys, ngrams.values / context_totals[context_idx]),
            escapes=Table(
                contexts,
                n_successors / context_totals / (1 - excluded_mass).clip(min=1e-16),
            ),
        )
    return model


def identify_language(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and code length ``bits``.

    Texts are never truncated and no shuffle is needed. Ties go to the first language in code point
    order. If a text is null or has no letters, or ``models`` is empty, the prediction is ``und``
    with score 0 and null bits.
    """
    table = AliasedTable(docs, text=text_col)
    prediction = F.lit(None).cast(_PREDICTION_SCHEMA)
    if models:
        raw_prediction = map_texts(
            lambda texts: _predict_language_batch(models, texts),
            _PREDICTION_SCHEMA,
            "text",
        )
        prediction = F.when(F.col("text").rlike(r"\p{L}"), raw_prediction)
    return table.restore(
        table.rows.withColumn("found", prediction),
        lang_pred=F.coalesce("found.language", F.lit(UNDETERMINED)),
        score=F.coalesce("found.chance", F.lit(0.0)),
        bits=F.col("found.bits"),
    )


_PREDICTION_SCHEMA = "struct<language: string, chance: double, bits: double>"


def _predict_language_batch(models: LanguageModels, texts: Texts) -> pa.Array:
    languages = sorted(models)
    ngram_length = max(len(model.levels) for model in models.values())
    ngrams = pa.array(byte_ngrams(texts, ngram_length)).dictionary_encode()
    unique_ngrams = ngrams.dictionary.to_numpy()
    inverse = ngrams.indices.to_numpy().astype(np.intp)
    bits = np.array(
        [
            range_sums(models[lang].bits(unique_ngrams)[inverse], texts.offsets)
            for lang in languages
        ]
    )
    min_bits = bits.min(axis=0)
    return struct_array(
        language=pa.array(languages).take(bits.argmin(axis=0)),
        chance=1 / np.exp2(min_bits - bits).sum(axis=0),
        bits=min_bits,
    )
