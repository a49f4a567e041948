"""Per-task gradient computation for the softmax classifier, on one shard of bounded size.

In each epoch, every example produces an update for the vectors it touches, weighted by its error.
A shard emits one weighted mean of the updated vectors per label, and one update per example that
applies to all of the example's features. Weighted means merge exactly, so the result does not
depend on how examples are partitioned into shards or labels into blocks.

Updates are normalized by their effect on the example's logits, so they suit vectors of any norm.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.functions.vectors import to_column, to_matrix
from tillmark.models.shards import compute_group_means

_BATCH_SIZE = 128

# For an example with maximum error, the label and feature updates each target a logit change of
# this value times the learning rate.
_STEP_SCALE = 200.0

_EPSILON = 1e-9

# Lower bound for shifted logits. Without clipping, very small probabilities would be subnormal
# floats, which are many times slower to process.
_MIN_LOGIT = -40.0


class TrainingShard:
    """A shard's examples and mean feature vectors, for one epoch at a given learning rate."""

    def __init__(self, lines: pa.Table, hidden: np.ndarray, lr: float) -> None:
        self._hidden = hidden
        self._dim = hidden.shape[1]
        self._step = _STEP_SCALE * lr
        self._copies = lines["copies"].to_numpy().astype(np.float64)
        self._chosen = (
            pc.list_flatten(lines["chosen"]).to_numpy().reshape(len(lines), -1)
        )
        self._unit_moves = self._hidden / _squared_norms(self._hidden)[:, None]

        self._log_totals = np.full(len(lines), -np.inf)
        self._own_logits = np.zeros(len(lines))
        self._misses, self._leverage = np.zeros((2, len(lines)))
        self._pulls = np.zeros_like(self._hidden)

    def loss(self) -> float:
        """Return the total loss, including duplicate examples.

        Call after all labels have been passed to ``measure`` or ``contrast``.
        """
        return float(self._copies @ (self._log_totals - self._own_logits).clip(min=0))

    def measure(self, labels: pa.Table) -> None:
        """Accumulate a block of labels into each example's softmax denominator."""
        for batch, logits, is_target in self._logits(labels):
            self._log_totals[batch] = np.logaddexp(
                self._log_totals[batch], _log_totals(logits)
            )
            self._own_logits[batch] += logits.sum(axis=1, where=is_target)

    def move_labels(self, labels: pa.Table) -> pa.Table:
        """Return weighted updates for a block of labels. Call ``measure`` on all blocks first."""
        label_vectors = to_matrix(labels["vector"], self._dim)
        weights = np.zeros(len(label_vectors))
        grads = np.zeros_like(label_vectors)
        for batch, logits, is_target in self._logits(labels):
            log_probs = logits - self._log_totals[batch, None].astype(np.float32)
            errors = np.exp(log_probs.clip(_MIN_LOGIT)) - is_target
            errors *= self._copies[batch, None]
            abs_errors = np.abs(errors)
            weights += abs_errors.sum(axis=0)
            grads += errors.T @ self._unit_moves[batch]
            self._misses[batch] += abs_errors.sum(axis=1) / 2
            self._leverage[batch] += abs_errors @ _squared_norms(label_vectors)
            self._pulls[batch] += errors @ label_vectors
        return self._proposals(
            labels["id"],
            label_vectors,
            weights,
            grads / weights.clip(_EPSILON)[:, None],
        )

    def contrast(self, labels: pa.Table) -> pa.Table:
        """Compute the logistic loss of each target and negative label, and return their updates."""
        ids = labels["id"]
        vectors = to_matrix(labels["vector"], self._dim)
        indices = (
            pc.index_in(self._chosen.ravel(), ids)
            .to_numpy()
            .reshape(self._chosen.shape)
        )
        signs = np.where(np.arange(indices.shape[1]), 1, -1)
        abs_errors = np.zeros(indices.shape)
        self._log_totals[:] = 0
        for column, sign in enumerate(signs):
            label_vectors = vectors[indices[:, column]]
            signed_logits = sign * np.vecdot(self._hidden, label_vectors)
            self._log_totals += np.logaddexp(0, signed_logits)
            abs_errors[:, column] = self._copies * np.exp(
                -np.logaddexp(0, -signed_logits)
            )
            self._leverage += abs_errors[:, column] * _squared_norms(label_vectors)
            self._pulls += sign * abs_errors[:, [column]] * label_vectors
        self._misses = abs_errors.sum(axis=1) / 2

        directions = np.concatenate([-self._unit_moves, self._unit_moves])
        direction_indices = np.ravel(
            np.arange(len(indices))[:, None] + len(indices) * (signs > 0)
        )
        weights_and_grads = compute_group_means(
            indices.ravel(), len(ids), abs_errors.ravel(), directions, direction_indices
        )
        return self._proposals(ids, vectors, *weights_and_grads)

    def move_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's feature update and weight. Compute all label updates first."""
        grads = self._pulls / self._leverage.clip(_EPSILON).astype(np.float32)[:, None]
        return -self._step * grads, self._misses

    def _logits(
        self, labels: pa.Table
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        ids = labels["id"].to_numpy()
        label_vectors = to_matrix(labels["vector"], self._dim)
        for batch in _batch_slices(len(self._hidden)):
            yield batch, self._hidden[batch] @ label_vectors.T, self._chosen[
                batch, :1
            ] == ids

    def _proposals(
        self,
        ids: pa.ChunkedArray,
        vectors: np.ndarray,
        weights: np.ndarray,
        grads: np.ndarray,
    ) -> pa.Table:
        updated = to_column(vectors - self._step * grads)
        return pa.table({"id": ids, "weight": weights, "vector": updated}).filter(
            weights > 0
        )


def score_label_block(
    text_ids: pa.ChunkedArray, hidden: np.ndarray, labels: pa.Table
) -> pa.Table:
    """Return each text's top label in a block, its ``logit`` and the block's ``log_total``."""
    text_ids = text_ids if len(labels) else text_ids.slice(0, 0)
    labels = labels.sort_by([("lines", "descending"), ("label", "descending")])
    label_vectors = to_matrix(labels["vector"], hidden.shape[1])
    top_indices = np.zeros(len(text_ids), int)
    logit = np.zeros(len(text_ids))
    log_total = np.zeros(len(text_ids))
    for batch in _batch_slices(len(text_ids)):
        logits = hidden[batch] @ label_vectors.T
        top_indices[batch], logit[batch] = logits.argmax(axis=1), logits.max(axis=1)
        log_total[batch] = _log_totals(logits)
    top_labels = {name: labels[name].take(top_indices) for name in ("label", "lines")}
    return pa.table(
        {"id": text_ids, **top_labels, "logit": logit, "log_total": log_total}
    )


def _log_totals(logits: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp of each row."""
    max_logits = logits.max(axis=1)
    exp_logits = np.exp((logits - max_logits[:, None]).clip(_MIN_LOGIT))
    return max_logits + np.log(exp_logits.sum(axis=1).astype(float))


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.vecdot(matrix, matrix).clip(_EPSILON)


def _batch_slices(lines: int) -> list[slice]:
    return [slice(start, start + _BATCH_SIZE) for start in range(0, lines, _BATCH_SIZE)]
