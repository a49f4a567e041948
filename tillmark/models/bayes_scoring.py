"""Predict the highest-scoring label for each text with a naive Bayes model of any size.

A label's score is its *base*, the score it would get if none of the text's words had been seen with
it in training, plus a *boost* of ln(count + 1) for each word that was. Both scorers return the same
results.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.tokens import words_digest
from tillmark.models.shards import group_by_shard, choose_num_shards, hash_to_shard
from tillmark.models.texts import TEXT_KEY, score_distinct_texts
from tillmark.operators.joins import UNIQUE, lookup_join
from tillmark.operators.ranking import top_n_per_group
from tillmark.operators.staging import (
    StagedDataFrame,
    partition_for_fan_out,
    pin,
    stage,
)
from tillmark.session import broadcast_bytes, run_concurrently

# Scores within this tolerance of the maximum are tied; ties go to the smallest label.
TIE_MARGIN = 1e-9

_LABEL_COLUMNS = ("label", "log_prior", "log_unseen")

# Above this label count, score with joins, provided the model fits in a broadcast join.
_MOST_BROADCAST_LABELS = 5000
_SHORTLIST = 16
_BLOCK_TEXTS = 128
_BATCH_TEXTS = 5000
_TIER_LABELS = 64
_MOST_SCORES_AT_ONCE = 4_000_000

# Size in the packed model of each word (excluding its text) and of each word-label pair.
_WORD_BYTES = 12
_BOOST_BYTES = 12


def select_scorer(
    labels: DataFrame, words: DataFrame, shortlist: int | None
) -> "BroadcastScorer | JoinScorer":
    """Select a scorer based on model size, or ``JoinScorer`` if ``shortlist`` is given.

    Joining with a model too large to broadcast shuffles one row per text, word and candidate
    label, so it is the last resort, used when even the labels cannot be broadcast.
    """
    boosts = words.select("word", *_LABEL_COLUMNS, F.log1p("word_count").alias("boost"))
    labels = stage(labels)
    can_broadcast = shortlist is None and labels.is_small and labels.rows > 0
    if can_broadcast and labels.rows <= _MOST_BROADCAST_LABELS:
        return BroadcastScorer(labels, boosts)
    staged_boosts = stage(boosts)
    if can_broadcast and not staged_boosts.is_small:
        return BroadcastScorer(labels, boosts)
    return JoinScorer(
        labels.frame, staged_boosts, _SHORTLIST if shortlist is None else shortlist
    )


class BroadcastScorer:
    """Scores texts within tasks, using broadcast labels and a vocabulary of any size.

    The labels are broadcast along with the words that have the most labels, up to the broadcast
    threshold. If the whole vocabulary fits, texts are scored without a shuffle. Otherwise, distinct
    texts are hash-partitioned into shards, and each remaining word is joined once to every shard
    that uses it.
    """

    def __init__(self, labels: StagedDataFrame, boosts: DataFrame) -> None:
        spark = boosts.sparkSession
        indices = np.arange(labels.rows, dtype=np.int32)
        ranked = (
            labels.frame.toArrow().sort_by("label").append_column("rank", [indices])
        )
        sorted_labels = ranked.sort_by([("log_prior", "descending")]).combine_chunks()
        label_index = {"label": sorted_labels["label"], "index": indices}
        postings = pin(
            boosts.join(
                F.broadcast(spark.createDataFrame(pa.table(label_index))), "label"
            )
            .groupBy("word")
            .agg(
                F.sort_array(F.collect_list(F.struct("index", "boost"))).alias(
                    "entries"
                )
            )
            .select("word", "entries.index", "entries.boost")
            .toDF("word", "index_list", "boost_list")
        )
        cutoff = _max_uncached_label_count(
            postings, broadcast_bytes(spark) - labels.size
        )
        is_broadcast = F.size("index_list") > cutoff
        common_words = postings.filter(is_broadcast).toArrow().combine_chunks()
        self.model = spark.sparkContext.broadcast((sorted_labels, common_words))
        self.other_words = postings.filter(~is_broadcast) if cutoff else None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``score`` to a DataFrame with a ``words`` column."""
        if self.other_words is not None:
            return score_distinct_texts(rows, self._score_in_shards)
        model = self.model

        @F.arrow_udf("struct<predicted_label: string, score: double>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return _predict_batch(texts, *model.value)

        return rows.withColumn("_best", predict_udf("words")).select(
            *rows.columns, "_best.*"
        )

    def _score_in_shards(self, texts: DataFrame) -> DataFrame:
        model = self.model
        staged = stage(texts, entries=F.sum(F.size("words") + 1))
        num_shards = choose_num_shards(
            texts.sparkSession, staged.metrics["entries"] or 0
        )
        sharded_texts = staged.frame.withColumn(
            "shard", hash_to_shard(num_shards, TEXT_KEY)
        )
        required_words = sharded_texts.select(
            "shard", F.explode("words").alias("word")
        ).distinct()
        shard_postings = lookup_join(
            self.other_words, required_words, "word", key_counts=UNIQUE
        )

        def predict_shard(texts: pa.Table, words: pa.Table) -> pa.Table:
            labels, common_words = model.value
            shard_words = words.select(common_words.column_names).cast(
                common_words.schema
            )
            postings = pa.concat_tables([common_words, shard_words])
            batch_results = [
                _predict_batch(batch["words"], labels, postings)
                for batch in texts.to_batches(_BATCH_TEXTS)
            ]
            predictions = pa.Table.from_struct_array(pa.concat_arrays(batch_results))
            return predictions.append_column(TEXT_KEY, texts[TEXT_KEY])

        return (
            group_by_shard(sharded_texts, num_shards)
            .cogroup(group_by_shard(shard_postings, num_shards))
            .applyInArrow(
                predict_shard,
                f"predicted_label string, score double, {TEXT_KEY} binary",
            )
        )


def _max_uncached_label_count(postings: DataFrame, budget_bytes: int) -> int:
    """Return the highest label count among words that do not fit the budget, or 0 if all fit.

    The budget is filled in descending order of label count.
    """
    label_count = F.size("index_list")
    word_bytes = F.octet_length("word") + _WORD_BYTES + label_count * _BOOST_BYTES
    sizes = postings.groupBy(label_count).agg(F.sum(word_bytes)).collect()
    for num_labels, size in sorted(sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return num_labels
    return 0


def _predict_batch(
    texts: pa.Array, labels: pa.Table, postings: pa.Table
) -> pa.StructArray:
    matched = postings.filter(
        pc.is_in(postings["word"], texts.flatten())
    ).combine_chunks()
    word_ids = pc.index_in(texts.flatten(), matched["word"])
    text_ids = np.repeat(
        np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
    )
    offsets = text_ids[np.asarray(word_ids.is_valid())].searchsorted(
        np.arange(len(texts) + 1)
    )
    known_ids = word_ids.drop_null().to_numpy().astype(np.int64)
    index = _TieredBoostIndex(labels, matched)
    step = min(math.ceil(_MOST_SCORES_AT_ONCE / len(labels)), _BLOCK_TEXTS)
    results = [
        index.best(known_ids, offsets[i : i + step + 1])
        for i in range(0, len(texts), step)
    ]
    label_ids, scores = map(np.concatenate, zip(*results))
    columns = [labels["label"].chunk(0).take(label_ids), scores]
    return pa.StructArray.from_arrays(columns, ["predicted_label", "score"])


class _TieredBoostIndex:
    """An inverted index of word boosts, with labels grouped into tiers by prior.

    A label's score is bounded above by its tier's best base plus each word's maximum boost in the
    tier. Tiers that cannot win or tie under this bound are pruned (Ding and Suel, 2011).
    """

    def __init__(self, labels: pa.Table, postings: pa.Table) -> None:
        padding = np.full(-len(labels) % _TIER_LABELS, -np.inf)
        priors = np.append(labels["log_prior"].to_numpy(), padding)
        unseen = np.pad(labels["log_unseen"].to_numpy(), (0, len(padding)), "edge")
        self.priors, self.unseen = (
            array.reshape(-1, _TIER_LABELS) for array in (priors, unseen)
        )
        self.count = len(self.priors)
        self.ranks = labels["rank"].to_numpy()

        label_counts = pc.list_value_length(postings["index_list"]).to_numpy()
        tiers, self.places = divmod(
            pc.list_flatten(postings["index_list"]).to_numpy(), _TIER_LABELS
        )
        self.boosts = pc.list_flatten(postings["boost_list"]).to_numpy()
        # Each run holds one word's boosts in one tier. Run keys are ordered by word, then tier.
        keys = (
            np.repeat(np.arange(len(label_counts)) * self.count, label_counts) + tiers
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys = keys[starts]
        self.starts = np.append(starts, len(keys))
        self.tops = np.maximum.reduceat(self.boosts, starts)

    def best(
        self, words: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best label index and score; ``edges`` are offsets into ``words``."""
        starts = edges[:-1]
        ends = edges[1:]
        texts = np.arange(len(edges) - 1)
        upper_bounds = self.priors.max(axis=1) + np.outer(
            ends - starts, self.unseen.max(axis=1)
        )
        text_ids, positions = _ranges(starts, ends)
        first_keys = words[positions] * self.count
        terms, runs = _ranges(
            *self.keys.searchsorted([first_keys, first_keys + self.count])
        )
        flat_idx = text_ids[terms] * self.count + self.keys[runs] - first_keys[terms]
        np.add.at(upper_bounds.reshape(-1), flat_idx, self.tops[runs])

        lower_bounds = self.scores(
            words, starts, ends, upper_bounds.argmax(axis=1)
        ).max(axis=1)
        row_texts, tiers = np.nonzero(
            upper_bounds >= lower_bounds[:, None] - 2 * TIE_MARGIN
        )
        scores = self.scores(words, starts[row_texts], ends[row_texts], tiers)
        max_scores = np.maximum.reduceat(
            scores.max(axis=1), row_texts.searchsorted(texts)
        )
        rows, cols = np.nonzero(scores >= max_scores[row_texts, None] - TIE_MARGIN)
        tied = tiers[rows] * _TIER_LABELS + cols
        best = np.lexsort((self.ranks[tied], row_texts[rows]))[
            row_texts[rows].searchsorted(texts)
        ]
        return tied[best], scores[rows[best], cols[best]]

    def scores(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, tiers: np.ndarray
    ) -> np.ndarray:
        """Score each slice of ``words`` against one tier's labels, returning a row per slice."""
        scores = self.priors[tiers] + (ends - starts)[:, None] * self.unseen[tiers]
        rows, positions = _ranges(starts, ends)
        keys = words[positions] * self.count + tiers[rows]
        terms, entries = _ranges(*self.starts[self.keys.searchsorted([keys, keys + 1])])
        flat_idx = rows[terms] * _TIER_LABELS + self.places[entries]
        np.add.at(scores.reshape(-1), flat_idx, self.boosts[entries])
        return scores


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - sizes.cumsum())[range_ids]


class JoinScorer:
    """Finds each text's exact best label using joins, without scoring every label.

    A text's shortlist contains the labels with the best base and those with the highest boosts for
    each of its words. Any other label's score is bounded above by the best base plus each word's
    highest remaining boost. If the best shortlisted score exceeds that bound, the result is final.
    The few remaining texts are rescored against the labels that could still reach that score.

    Texts are deduplicated by their in-vocabulary words before scoring.
    """

    def __init__(
        self, labels: DataFrame, boosts: StagedDataFrame, shortlist: int
    ) -> None:
        ranked = top_n_per_group(
            boosts.frame, ["word"], [F.desc("boost"), "label"], shortlist + 1
        )
        is_shortlisted = F.col("place") <= shortlist
        vocabulary = ranked.groupBy("word").agg(
            F.max(F.when(is_shortlisted, 0.0).otherwise(F.col("boost"))).alias(
                "unlisted_boost"
            )
        )
        self.labels, self.boosts = labels, boosts
        self.shortlists, self.vocabulary = run_concurrently(
            labels.sparkSession, stage, [ranked.filter(is_shortlisted), vocabulary]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``score`` to a DataFrame with a ``words`` column."""
        return score_distinct_texts(rows, self._score)

    def _score(self, texts: DataFrame) -> DataFrame:
        known_word = F.when(F.col("unlisted_boost").isNotNull(), F.col("word"))
        occurrences = texts.select(TEXT_KEY, F.explode_outer("words").alias("word"))
        text_bags = stage(
            lookup_join(occurrences, self.vocabulary, "word", "left")
            .groupBy(F.col(TEXT_KEY).alias("asked"))
            .agg(
                F.sort_array(F.collect_list(known_word)).alias("words"),
                F.count(known_word).alias("length"),
                F.sum("unlisted_boost").alias("unlisted_boost"),
            )
            .withColumn(TEXT_KEY, words_digest(F.col("words"))),
            lengths=F.collect_set("length"),
        )
        bags = text_bags.frame.groupBy(TEXT_KEY, "words", "length").agg(
            F.max("unlisted_boost").alias("unlisted_boost")
        )
        best_bases = self._best_bases(text_bags.metrics["lengths"])
        needs_rescoring = F.col("in_doubt")
        first_pass = stage(
            self._winners(bags, self._shortlisted, best_bases),
            doubts=F.count_if(needs_rescoring),
        )
        predictions = first_pass.frame
        if first_pass.metrics["doubts"]:
            thresholds = predictions.filter(needs_rescoring).select(
                TEXT_KEY, F.col("score").alias("to_reach")
            )
            rescored = self._winners(
                bags.join(thresholds, TEXT_KEY), self.challengers, best_bases
            )
            predictions = predictions.filter(~needs_rescoring).unionByName(rescored)
        scored_df = lookup_join(
            text_bags.frame.select("asked", TEXT_KEY), predictions, TEXT_KEY
        )
        return scored_df.select(
            F.col("asked").alias(TEXT_KEY), "predicted_label", "score"
        )

    def _shortlisted(self, terms: DataFrame) -> DataFrame:
        return lookup_join(terms, self.shortlists, "word")

    def challengers(self, terms: DataFrame) -> DataFrame:
        """Return labels that could score ``to_reach``, given rows of text, ``length`` and ``word``.

        Applies MaxScore (Turtle and Flood, 1995) within tiers of labels with similar priors. A
        label is retrieved through the rarest word it shares with the text, so its total boost is
        bounded by the maximum boosts of that word and the more frequent ones. If this bound leaves
        the tier below the threshold, the word's labels are pruned. For example, a town name shared
        by all merchants generates no candidates.
        """
        tiered_boosts = self.boosts.frame.withColumn("tier", F.floor("log_prior"))
        tier_stats = tiered_boosts.groupBy("word", "tier").agg(
            F.count("*").alias("labels"),
            F.max("boost").alias("top_boost"),
            F.max("log_prior").alias("log_prior"),
            F.max("log_unseen").alias("log_unseen"),
        )
        term_counts = terms.groupBy(TEXT_KEY, "length", "to_reach", "word").agg(
            F.count("*").alias("times")
        )
        frequency_window = Window.partitionBy(TEXT_KEY, "tier").orderBy(
            F.desc("labels"), "word"
        )
        max_boost = F.col("times") * F.col("top_boost")
        preceding_boost = F.sum(max_boost).over(frequency_window) - max_boost
        essential_terms = (
            lookup_join(term_counts, tier_stats, "word")
            .withColumn("needed", F.col("to_reach") - preceding_boost - 3 * TIE_MARGIN)
            .filter(_base() + max_boost >= F.col("needed"))
            .select(TEXT_KEY, "length", "word", "tier", "times", "needed")
        )
        candidates = lookup_join(essential_terms, tiered_boosts, ["word", "tier"])
        return candidates.filter(
            _base() + F.col("times") * F.col("boost") >= F.col("needed")
        )

    def _best_bases(self, lengths: list[int]) -> StagedDataFrame:
        """Return the labels with the best base, including ties, for each in-vocabulary word count.

        Among labels with the same prior, only the smallest label and those with the fewest training
        words need to be considered.
        """
        by_prior = Window.partitionBy("log_prior")
        has_min_words = (
            F.col("log_unseen") >= F.max("log_unseen").over(by_prior) - TIE_MARGIN
        )
        bases = (
            self.labels.groupBy("log_prior", "log_unseen")
            .agg(F.min("label").alias("label"))
            .withColumn(
                "able",
                has_min_words | (F.col("label") == F.min("label").over(by_prior)),
            )
            .filter("able")
            .withColumn("length", F.explode(F.lit(lengths).cast("array<bigint>")))
        )
        max_bases = bases.groupBy("length").agg(F.max(_base()).alias("highest"))
        return stage(
            lookup_join(bases, max_bases, "length").filter(
                _base() >= F.col("highest") - TIE_MARGIN
            )
        )

    def _winners(
        self,
        bags: DataFrame,
        get_candidates: Callable[[DataFrame], DataFrame],
        best_bases: StagedDataFrame,
    ) -> DataFrame:
        """Compute exact scores for each text's candidate labels and return the best one."""
        bags = partition_for_fan_out(bags, TEXT_KEY)
        terms = bags.withColumn("word", F.explode_outer("words")).drop("words")
        candidates = (
            get_candidates(terms)
            .select(TEXT_KEY, *_LABEL_COLUMNS)
            .unionByName(
                lookup_join(bags, best_bases, "length").select(
                    TEXT_KEY, *_LABEL_COLUMNS
                )
            )
            .distinct()
        )
        candidate_terms = candidates.join(terms.hint("merge"), TEXT_KEY).select(
            TEXT_KEY, "unlisted_boost", "label", "word", _base().alias("base")
        )
        by_text = Window.partitionBy(TEXT_KEY)
        tie_cutoff = F.max("score").over(by_text) - TIE_MARGIN
        unlisted = F.coalesce("unlisted_boost", F.lit(0.0))
        needs_rescoring = (unlisted > 0) & (
            F.max("base").over(by_text) + unlisted >= tie_cutoff - TIE_MARGIN
        )
        scores = (
            lookup_join(candidate_terms, self.boosts, ["word", "label"], "left")
            .groupBy(TEXT_KEY, "unlisted_boost", "label", "base")
            .agg(
                (F.col("base") + F.coalesce(F.sum("boost"), F.lit(0.0))).alias("score")
            )
            .withColumns(
                {"tied": F.col("score") >= tie_cutoff, "in_doubt": needs_rescoring}
            )
        )
        return top_n_per_group(scores.filter("tied"), [TEXT_KEY], ["label"], 1).select(
            TEXT_KEY, F.col("label").alias("predicted_label"), "score", "in_doubt"
        )


def _base() -> Column:
    return F.col("log_prior") + F.col("length") * F.col("log_unseen")
