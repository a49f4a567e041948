"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tokens are stored in a flat array, with offsets marking sequence boundaries. Computation is
vectorized across sequences, so loops run once per time step rather than once per token.
"""

from dataclasses import dataclass

import numpy as np

from tillmark.llm.batches import concat_ranges
from tillmark.llm.fitting import minimize

# Also serves as the implicit start state of every sequence.
OUTSIDE_TAG = 0

_FORBIDDEN_SCORE = -1e4


class PackedSequenceLayout:
    """A time-major token ordering, with sequences sorted by descending length.

    ``steps`` holds one slice of that ordering per time step. The sequences active at each step are
    a prefix of those active at the previous step.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1]
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = (
            starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)] + positions
        )
        ends = np.cumsum(batch_sizes).tolist()
        self.steps = [slice(start, end) for start, end in zip([0, *ends], ends)]


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per (feature, tag) and transition weights per tag pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. ``features`` has one column per token."""
        scores = self.emissions.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.emissions.take(row, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        Sequences are split where the best path is guaranteed to have the outside tag, and the
        segments are decoded together. The result is the same, but a long line cannot stall a batch.
        """
        needs_decoding = self._may_be_inside(features)
        needs_decoding[1:] |= needs_decoding[:-1].copy()
        token_idx = np.flatnonzero(needs_decoding)
        gaps = np.flatnonzero(np.diff(token_idx) > 1) + 1
        segment_offsets = np.union1d(gaps, np.searchsorted(token_idx, offsets))
        tags = np.full(features.shape[1], OUTSIDE_TAG)
        tags[token_idx] = self._viterbi(
            features.take(token_idx, axis=1), segment_offsets
        )
        return tags

    def _may_be_inside(self, features: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in spans that could match or beat the all-outside score."""
        margins = (
            self.emissions[:, OUTSIDE_TAG + 1 :].max(axis=1)
            - self.emissions[:, OUTSIDE_TAG]
        )
        trans_gains = self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        gains = (
            sum(margins.take(row) for row in features)
            + trans_gains[:, OUTSIDE_TAG + 1 :].max()
        )
        cumsum = np.append(0, np.cumsum(gains, dtype=np.float64))
        max_gain = np.maximum.accumulate(cumsum[:0:-1])[::-1] - np.minimum.accumulate(
            cumsum[:-1]
        )
        return max_gain + trans_gains[:, OUTSIDE_TAG].max() >= 0

    def _viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        layout = PackedSequenceLayout(offsets)
        trellis = np.ascontiguousarray(
            self.token_scores(features.take(layout.order, axis=1)).T
        )
        incoming = self.transitions[OUTSIDE_TAG][:, None]
        for step in layout.steps:
            scores = trellis[:, step]
            scores += incoming[:, : scores.shape[1]]
            # Only relative scores matter, so recenter to preserve precision on long sequences.
            scores -= scores[OUTSIDE_TAG].copy()
            incoming = (scores[:, None, :] + self.transitions[:, :, None]).max(axis=0)

        tags = np.empty(len(layout.order), np.intp)
        next_tags = np.zeros(0, np.intp)
        for step in reversed(layout.steps):
            scores = trellis[:, step]
            scores[:, : len(next_tags)] += self.transitions[:, next_tags]
            tags[layout.order[step]] = next_tags = scores.argmax(axis=0)
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    allowed: np.ndarray,
    penalty: float = 0.1,
    max_iter: int = 60,
) -> Crf:
    """Fit by L2-regularized maximum likelihood. ``allowed[a, b]`` is true if tag b may follow a."""
    layout = PackedSequenceLayout(offsets)
    prev_tags = np.roll(tags, 1)
    prev_tags[offsets[:-1][np.diff(offsets) > 0]] = OUTSIDE_TAG
    observed_counts = np.zeros(allowed.shape)
    np.add.at(observed_counts, (prev_tags, tags), 1)
    features, tags = features[:, layout.order], tags[layout.order]
    token_idx = np.arange(len(tags))

    def build_model(weights: np.ndarray) -> Crf:
        emissions, transitions = np.split(
            weights.reshape(-1, len(allowed)), [n_features]
        )
        return Crf(emissions, np.where(allowed, transitions, _FORBIDDEN_SCORE))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(weights)
        scores = model.token_scores(features)
        log_z, errors, expected_counts = _forward_backward(
            scores, model.transitions, layout
        )
        loss = (
            log_z
            - scores[token_idx, tags].sum()
            - (model.transitions * observed_counts).sum()
        )
        errors[token_idx, tags] -= 1
        emission_grads = [
            sum(np.bincount(row, error, n_features) for row in features)
            for error in errors.T.copy()
        ]
        gradient = np.append(
            np.transpose(emission_grads), expected_counts - observed_counts
        )
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    initial_weights = np.zeros((n_features + len(allowed)) * len(allowed))
    return build_model(
        minimize(objective, initial_weights, max_iter).astype(np.float32)
    )


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, layout: PackedSequenceLayout
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    factors = np.exp(scores - max_scores)
    exp_trans = np.exp(transitions)
    alpha = np.empty_like(factors)
    log_z = max_scores.sum()
    incoming = exp_trans[[OUTSIDE_TAG]]
    for step in layout.steps:
        unscaled_alpha = incoming[: step.stop - step.start] * factors[step]
        scale = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[step] = unscaled_alpha / scale
        factors[step] /= scale
        log_z += np.log(scale).sum()
        incoming = alpha[step] @ exp_trans

    beta = np.ones_like(factors)
    pair_weights = np.zeros_like(exp_trans)
    message = factors[:0]
    for step in reversed(layout.steps):
        non_final = slice(step.start, step.start + len(message))
        beta[non_final] = message @ exp_trans.T
        pair_weights += alpha[non_final].T @ message
        message = factors[step] * beta[step]
    pair_weights[OUTSIDE_TAG] += message.sum(axis=0)
    return log_z, alpha * beta, pair_weights * exp_trans
