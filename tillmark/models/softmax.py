"""Softmax classifier over a text's mean feature vector (Joulin et al., 2017, "Bag of Tricks").

All vectors stay distributed. Words have negative ids, followed by hash buckets and then by labels
in descending order of frequency. Each epoch is one full-batch update, so the model is the same, up
to rounding, on any cluster and under any size limits.

Deduplicated examples are partitioned into shards. A shard receives the mean vector of each of its
examples and streams over the labels in blocks twice: once for the softmax denominators and once for
the errors. With negative sampling it receives only its examples' target and sampled labels.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillmark.functions.draws import uniform
from tillmark.functions.tokens import char_ngrams, hash_bucket, word_id
from tillmark.functions.vectors import FLOAT_BYTES, zero_vector
from tillmark.models.bands import BandedVectors, build_weighted_updates, assemble_means
from tillmark.models.descent import TrainingShard, score_label_block
from tillmark.models.shards import (
    choose_num_shards,
    merge_weighted_means,
    hash_to_shard,
    cogroup_block_pairs,
)
from tillmark.models.store import ModelRun
from tillmark.models.texts import TEXT_KEY, score_distinct_texts
from tillmark.models.word_vectors import WordVectors
from tillmark.operators.corpus import (
    deduplicate_examples,
    filter_frequent_labels,
    drop_rare_words,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import with_row_number
from tillmark.operators.staging import pin, stage
from tillmark.session import broadcast_bytes, get_shuffle_partitions
from tillmark.settings import TrainerSettings

_MIN_LABELS_PER_TASK = 100

# Weight of a vector's current value when averaged with its updates. One example with maximum error
# has weight 1.
_INERTIA = 0.1

# Sentinel id that no vector uses. The loss is emitted as its weight and summed with the updates.
_LOSS_ID = (1 << 63) - 1

# Roles of a shard's input rows, in the order they arrive.
_LINES, _MEANS, _DRAWN_LABELS, _LABELS_TO_MEASURE, _LABELS_TO_MOVE = range(5)

# Shard output: label updates have an id, and per-example feature updates have a band.
_SHARD_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "weight": pa.float64(),
        "vector": pa.binary(),
        "band": pa.int32(),
        "block": pa.binary(),
        "shard": pa.int32(),
    }
)


@dataclass(frozen=True)
class SoftmaxClassifier:
    """Packed feature and label vectors, with their training settings and metrics."""

    FAMILY = "softmax"

    settings: TrainerSettings
    features: DataFrame
    """``id`` and ``vector`` of each word and of each hash bucket in use."""
    labels: DataFrame
    """``label``, its example count (``lines``) and its ``vector``."""
    line_count: int
    label_count: int
    losses: list[float]
    """Mean loss before training and after each epoch."""

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: TrainerSettings = TrainerSettings()
    ) -> "SoftmaxClassifier":
        """Jointly train feature and label vectors on rows with ``label`` and ``words``.

        An epoch is O(examples * labels). For very many labels, set ``loss`` to negative sampling.
        """
        return _SoftmaxTrainer(examples, settings).train()

    @classmethod
    def fit_on_vectors(
        cls,
        examples: DataFrame,
        word_vectors: WordVectors,
        settings: TrainerSettings = TrainerSettings(),
    ) -> "SoftmaxClassifier":
        """Like ``fit``, but use frozen pretrained word vectors as the only features."""
        settings = replace(
            settings, dim=word_vectors.dim, word_ngrams=1, max_char_ngram=0
        )
        return _SoftmaxTrainer(examples, settings, pin(word_vectors.by_id())).train()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and its ``probability`` to rows with ``words``.

        Features not seen in training are ignored. A text with no known features gets the zero
        vector, making all labels equally likely; ties go to the most frequent label. A model
        trained with negative sampling scores labels independently, so its probabilities need not
        sum to 1.
        """
        return score_distinct_texts(df, self._score)

    def save(self, run: ModelRun) -> None:
        """Save the model to a run directory."""
        metadata = {
            "settings": asdict(self.settings),
            "line_count": self.line_count,
            "label_count": self.label_count,
            "losses": self.losses,
        }
        run.save_model(
            self.FAMILY, metadata, features=self.features, labels=self.labels
        )

    @classmethod
    def load(cls, run: ModelRun) -> "SoftmaxClassifier":
        """Load a saved model."""
        metadata, tables = run.load_model(cls.FAMILY)
        return cls(TrainerSettings(**metadata.pop("settings")), **tables, **metadata)

    def _score(self, texts: DataFrame) -> DataFrame:
        """Score text shards against label blocks. Only very large label sets need several blocks."""
        spark, dim = texts.sparkSession, self.settings.dim
        staged = stage(
            texts.select(
                F.col(TEXT_KEY).alias("line"),
                feature_ids(F.col("words"), self.settings).alias("features"),
            ),
            entries=F.sum(F.size("features") + 1),
        )
        num_shards = choose_num_shards(spark, staged.metrics["entries"] or 0)
        lines = staged.frame.withColumn("shard", hash_to_shard(num_shards, "line"))
        means = BandedVectors(lines, num_shards, dim, self.features).means()
        sharded = lines.drop("features").unionByName(means, allowMissingColumns=True)

        def score_tile(table: pa.Table, labels: pa.Table) -> pa.Table:
            text_ids = table.filter(table["band"].is_null())["line"].sort()
            means = table.filter(table["band"].is_valid())
            hidden = (
                assemble_means(means, len(text_ids))
                if len(text_ids)
                else np.zeros((0, dim))
            )
            return score_label_block(text_ids, hidden, labels)

        num_blocks = max(math.ceil(self.label_count / _labels_per_task(spark, dim)), 1)
        tiles = cogroup_block_pairs(
            sharded, F.col("shard"), num_shards, self.labels, "label", num_blocks
        )
        block_scores = tiles.applyInArrow(
            score_tile,
            "id binary, label string, lines bigint, logit double, log_total double",
        )
        score_struct = F.struct("logit", "lines", "label", "log_total")
        best = F.array_max("blocks")
        inverse_probability = F.aggregate(
            F.sort_array("blocks"),
            F.lit(0.0),
            lambda acc, block: acc + F.exp(block["log_total"] - best["logit"]),
        )
        if self.settings.loss != "softmax":
            inverse_probability = 1 + F.exp(-best["logit"])
        if num_blocks == 1:
            text_scores = block_scores.withColumn("blocks", F.array(score_struct))
        else:
            text_scores = block_scores.groupBy("id").agg(
                F.collect_list(score_struct).alias("blocks")
            )
        return text_scores.select(
            F.col("id").alias(TEXT_KEY),
            best["label"].alias("predicted_label"),
            (1 / inverse_probability).alias("probability"),
        )


def feature_ids(words: Column, settings: TrainerSettings) -> Column:
    """Return feature ids. Words get their own; word and character n-grams share hash buckets."""

    def hash_feature(feature: Column) -> Column:
        return hash_bucket(feature, settings.buckets).cast("bigint")

    def get_word_ngram(start: Column, n: int) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every n-gram.
        return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(n)))

    def hash_word_ngrams(n: int) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, start: hash_feature(get_word_ngram(start, n))
        )

    def hash_char_ngrams(word: Column) -> Column:
        ngrams = char_ngrams(word, settings.min_char_ngram, settings.max_char_ngram)
        return F.transform(ngrams, hash_feature)

    ids = [
        F.transform(words, word_id),
        *map(hash_word_ngrams, range(2, settings.word_ngrams + 1)),
    ]
    if settings.max_char_ngram:
        ids.append(F.flatten(F.transform(words, hash_char_ngrams)))
    return F.concat(*ids)


class _SoftmaxTrainer:
    """Trains on sharded examples. With ``pretrained`` feature vectors, only labels are learned."""

    def __init__(
        self,
        examples: DataFrame,
        settings: TrainerSettings,
        pretrained: DataFrame | None = None,
    ) -> None:
        self.settings, self.given = settings, pretrained
        filtered = drop_rare_words(examples, settings.min_count)
        staged = stage(
            deduplicate_examples(
                filter_frequent_labels(filtered, settings.min_label_count)
            ).select(
                F.monotonically_increasing_id().alias("line"),
                F.xxhash64(F.lit(settings.seed), "label", "words").alias("draw"),
                "label",
                "copies",
                feature_ids(F.col("words"), settings).alias("features"),
            ),
            entries=F.sum(F.size("features") + 1),
            lines=F.sum("copies"),
        )
        self.line_count = staged.metrics["lines"] or 0
        self.shards = choose_num_shards(
            examples.sparkSession, staged.metrics["entries"] or 0
        )
        label_counts = staged.frame.groupBy("label").agg(F.sum("copies").alias("lines"))
        self.labels = stage(
            with_row_number(
                label_counts, [F.desc("lines"), "label"], "id", settings.buckets
            )
        )
        # Merge label updates in enough groups to keep each group about the size of a shard.
        num_updates = self.shards * self.labels.rows
        if settings.loss != "softmax":
            num_updates = min(num_updates, staged.rows * (settings.negatives + 1))
        self.homes = choose_num_shards(examples.sparkSession, num_updates)
        with_label_ids = lookup_join(
            staged.frame, self.labels, "label", key_counts=F.col("lines")
        )
        self.lines = with_label_ids.withColumn(
            "shard", hash_to_shard(self.shards, "draw")
        )

    def train(self) -> SoftmaxClassifier:
        """Run all epochs. Each pass first computes the loss resulting from the previous one."""
        settings, losses = self.settings, []
        labels = self.labels.frame.select(
            "id", zero_vector(settings.dim).alias("vector")
        )
        initializer = settings.seed if self.given is None else self.given
        vectors = BandedVectors(self.lines, self.shards, settings.dim, initializer)
        means = pin(vectors.means())

        for epoch in range(settings.epochs + 1):
            lr = settings.lr * (1 - epoch / settings.epochs) ** 2
            # Label vectors start at zero, so feature gradients are zero in the first epoch.
            update_features = self.given is None and 0 < epoch < settings.epochs
            results = self._pass(
                means, labels, epoch, lr, vectors.bands if update_features else []
            )
            if update_features:
                results = pin(results)
                vectors.move(results.where(F.col("band").isNotNull()), _INERTIA)
                means = vectors.means()
            label_updates = results.where(F.col("id").isNotNull()).select(
                "id", "weight", "vector"
            )
            weighted_vectors = label_updates.unionByName(
                labels.withColumn("weight", F.lit(_INERTIA))
            )
            updated = stage(
                merge_weighted_means(weighted_vectors, settings.dim, self.homes),
                loss=F.sum(F.when(F.col("id") == _LOSS_ID, F.col("weight"))),
            )
            losses.append((updated.metrics["loss"] or 0.0) / max(self.line_count, 1))
            labels = updated.frame.where(F.col("id") != _LOSS_ID).drop("weight")

        features = vectors.finish() if self.given is None else self.given
        label_vectors = self.labels.frame.join(labels, "id")
        counts = (self.line_count, self.labels.rows)
        return SoftmaxClassifier(
            settings, features, label_vectors.drop("id"), *counts, losses
        )

    def _pass(
        self,
        means: DataFrame,
        labels: DataFrame,
        epoch: int,
        lr: float,
        bands_to_update: list[slice],
    ) -> DataFrame:
        """Compute each shard's loss and, unless ``lr`` is 0, its label and feature band updates."""
        settings = self.settings
        lines = self.lines.select("shard", "line", "copies", self._chosen(epoch))
        if settings.loss == "softmax":
            roles = (
                [_LABELS_TO_MEASURE, _LABELS_TO_MOVE] if lr else [_LABELS_TO_MEASURE]
            )
            all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
            labels = labels.withColumn("shard", all_shard_ids)
        else:
            sampled_ids = lines.select(
                "shard", F.explode("chosen").alias("id")
            ).distinct()
            roles = [_DRAWN_LABELS]
            labels = sampled_ids.join(labels.hint("merge"), "id")
        labels = labels.withColumn("role", F.explode(F.lit(roles)))

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, chunks in groupby(
                _split_by_shard_and_role(batches), itemgetter(0)
            ):
                for table in _train_shard(chunks, settings, lr, bands_to_update):
                    table = table.append_column(
                        "shard", [np.full(len(table), shard_id, np.int32)]
                    )
                    tables = [_SHARD_RESULT_SCHEMA.empty_table(), table]
                    yield from pa.concat_tables(
                        tables, promote_options="default"
                    ).to_batches()

        num_partitions = min(self.shards, get_shuffle_partitions(lines.sparkSession))
        return (
            lines.withColumn("role", F.lit(_LINES))
            .unionByName(
                means.withColumn("role", F.lit(_MEANS)), allowMissingColumns=True
            )
            .unionByName(labels, allowMissingColumns=True)
            .repartitionById(num_partitions, "shard")
            .sortWithinPartitions("shard", "role")
            .mapInArrow(train_partition, from_arrow_schema(_SHARD_RESULT_SCHEMA))
        )

    def _chosen(self, epoch: int) -> Column:
        """Return an example's target label id and any negative samples, resampled each epoch.

        Squaring the uniform sample favours frequent labels, the most likely false positives.
        """
        settings = self.settings
        num_other_labels = self.labels.rows - 1

        def sample_negative(index: int) -> Column:
            rand = uniform(f"negative {epoch} {index}", settings.seed, "draw")
            sampled_id = settings.buckets + F.floor(rand * rand * num_other_labels)
            return sampled_id + (sampled_id >= F.col("id")).cast("bigint")

        num_negatives = (
            settings.negatives if settings.loss != "softmax" and num_other_labels else 0
        )
        return F.array("id", *map(sample_negative, range(num_negatives))).alias(
            "chosen"
        )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table]]:
    """Split sorted batches wherever the shard or role changes."""
    for batch in batches:
        keys = np.column_stack([batch["shard"], batch["role"]])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield *keys[start], pa.table(batch[start:end])


def _train_shard(
    chunks: Iterator[tuple[int, int, pa.Table]],
    settings: TrainerSettings,
    lr: float,
    bands_to_update: list[slice],
) -> Iterator[pa.Table]:
    """Run one epoch on a shard, buffering its examples and means but streaming label blocks."""
    buffers: dict[int, list[pa.Table]] = {_LINES: [], _MEANS: [], _DRAWN_LABELS: []}

    def build_shard() -> TrainingShard:
        lines = pa.concat_tables(buffers[_LINES]).sort_by("line")
        return TrainingShard(
            lines, assemble_means(pa.concat_tables(buffers[_MEANS]), len(lines)), lr
        )

    shard = None
    for _, role, table in chunks:
        if role in buffers:
            buffers[role].append(table)
        elif not buffers[_LINES]:
            return
        elif role == _LABELS_TO_MEASURE:
            shard = shard or build_shard()
            shard.measure(table)
        else:
            yield shard.move_labels(table)
    if settings.loss != "softmax":
        shard = build_shard()
        yield shard.contrast(pa.concat_tables(buffers[_DRAWN_LABELS]))
    if bands_to_update:
        yield build_weighted_updates(*shard.move_features(), bands_to_update)
    packed_zeros = bytes(settings.dim * FLOAT_BYTES)
    yield pa.table(
        {"id": [_LOSS_ID], "weight": [shard.loss()], "vector": [packed_zeros]}
    )


def _labels_per_task(spark: SparkSession, dim: int) -> int:
    return max(broadcast_bytes(spark) // (FLOAT_BYTES * dim), _MIN_LABELS_PER_TASK)
