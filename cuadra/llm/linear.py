"""Sparse logistic regression over sets of hashed features, for samples of bounded size."""

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cuadra.llm.batches import lengths_to_offsets, segment_sums

FEATURE_BITS = 22
# Regularization strengths: L1 for sparse features, L2 for dense inputs.
_PENALTY, _DENSE_PENALTY = 0.3, 0.3
# A fit has converged when no weight's gradient exceeds this fraction of its penalty.
_TOLERANCE = 0.1
# While features are still being added, only converge to this fraction of their largest gradient.
_EARLY_TOLERANCE = 0.5
# A zero-weight feature leaves the working set if its gradient is below this fraction of its penalty.
_INACTIVE_GRADIENT_RATIO = 0.9
_INITIAL_WORKING_SET_SIZE = 64
_ENTRIES_PER_CHUNK = 1 << 17
_MAX_ITERATIONS = 1000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSets:
    """Binary CSR matrix: row ``i`` holds the distinct ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    def rows(self, mask: np.ndarray) -> "FeatureSets":
        """Select rows by boolean mask."""
        lengths = np.diff(self.bounds)
        return FeatureSets(
            self.features[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )

    def columns(self, feature_ids: np.ndarray) -> "FeatureSets":
        """Select ``feature_ids``, which must be sorted, and reindex each by its position there."""
        is_selected = np.zeros(1 << FEATURE_BITS, bool)
        is_selected[feature_ids] = True
        entry_idx = np.flatnonzero(is_selected[self.features])
        return FeatureSets(
            feature_ids.searchsorted(self.features[entry_idx]),
            entry_idx.searchsorted(self.bounds),
        )

    def transposed(self, num_features: int) -> "FeatureSets":
        """Return the transpose: an inverted index from each feature to the rows containing it."""
        offsets = lengths_to_offsets(np.bincount(self.features, minlength=num_features))
        entries = np.left_shift(self.features, 32, dtype=np.int64)
        lengths = np.diff(self.bounds)
        entries |= np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        entries.sort()
        entries &= (1 << 32) - 1
        return FeatureSets(entries, offsets)

    def sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum ``feature_values`` over each row's features (a sparse matrix-vector product)."""
        sums = np.empty(len(self.bounds) - 1)
        chunk_starts = self.bounds.searchsorted(
            range(0, len(self.features) + 1, _ENTRIES_PER_CHUNK)
        )
        for start, stop in pairwise([*chunk_starts, len(sums)]):
            offsets = self.bounds[start : stop + 1]
            values = feature_values.take(self.features[offsets[0] : offsets[-1]])
            sums[start:stop] = segment_sums(values, offsets - offsets[0])
        return sums


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``weights`` holds the feature weights, the dense weights, then the bias."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, feature_sets: FeatureSets, dense: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(
            _compute_margins(feature_sets.columns(self.features), dense, self.weights)
        )


def fit_logistic(
    feature_sets: FeatureSets, dense: np.ndarray, labels: np.ndarray
) -> LogisticModel:
    """Fit a model to 0/1 labels, using only L1 to select among features seen in at least two rows.

    The penalty grows slowly with a feature's document frequency, since common words are more likely
    to correlate with the labels by chance. As a result, informative words get large weights and
    text length carries no signal.

    Most weights stay 0, so the solver optimizes a small working set of features, with a loose
    tolerance while that set is changing. It stops after a fully converged fit in which no feature
    outside the set has a gradient large enough to overcome its penalty. An inactive feature is
    removed from the set at most once, which guarantees termination.
    """
    inverted_index = feature_sets.transposed(1 << FEATURE_BITS)
    is_eligible = np.diff(inverted_index.bounds) > 1
    feature_ids = np.flatnonzero(is_eligible)
    inverted_index = inverted_index.rows(is_eligible)
    penalties = _l1_penalties(np.diff(inverted_index.bounds))
    sparse_weights = np.zeros(len(feature_ids))
    dense_weights = np.zeros(dense.shape[1] + 1)
    working_set, was_removed = np.zeros((2, len(feature_ids)), bool)
    tolerance = _TOLERANCE
    while True:
        initial_weights = np.append(sparse_weights[working_set], dense_weights)
        weights, residuals = _fit_weights(
            inverted_index.rows(working_set), dense, labels, initial_weights, tolerance
        )
        sparse_weights[working_set], dense_weights = np.split(
            weights, [-len(dense_weights)]
        )
        grad_ratios = np.abs(inverted_index.sums(residuals)) / penalties
        violators = np.flatnonzero(~working_set & (grad_ratios > 1 + _TOLERANCE))
        if not len(violators) and tolerance == _TOLERANCE:
            return LogisticModel(
                feature_ids[sparse_weights != 0],
                np.append(sparse_weights[sparse_weights != 0], dense_weights),
            )
        inactive = (
            working_set
            & ~was_removed
            & (sparse_weights == 0)
            & (grad_ratios < _INACTIVE_GRADIENT_RATIO)
        )
        working_set[inactive], was_removed[inactive] = False, True
        working_set[
            violators[
                np.argsort(-grad_ratios[violators])[
                    : max(working_set.sum(), _INITIAL_WORKING_SET_SIZE)
                ]
            ]
        ] = True
        tolerance = max(
            _TOLERANCE, _EARLY_TOLERANCE * (grad_ratios[violators].max(initial=1) - 1)
        )


def _l1_penalties(doc_freqs: np.ndarray) -> np.ndarray:
    return _PENALTY * doc_freqs**0.25


def _fit_weights(
    inverted_index: FeatureSets,
    dense: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the features in ``inverted_index`` and return the weights and per-row residuals."""
    doc_freqs = np.diff(inverted_index.bounds)
    feature_sets = inverted_index.transposed(len(labels))
    is_sparse = np.arange(len(initial_weights)) < len(doc_freqs)
    doc_freqs = np.append(doc_freqs, np.full(dense.shape[1] + 1, len(labels) + 1))
    # Precondition by scaling each weight by its input's magnitude, which evens out the step sizes.
    scales = np.sqrt(doc_freqs)

    def loss_and_grad(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights / scales
        margins = _compute_margins(feature_sets, dense, weights)
        l2_grad = _DENSE_PENALTY * weights * ~is_sparse
        residuals = _sigmoid(margins) - labels
        grad = np.concatenate(
            [inverted_index.sums(residuals), residuals @ dense, [residuals.sum()]]
        )
        log_loss = np.logaddexp(0, margins).sum() - _dot(margins, labels)
        return log_loss + _dot(l2_grad, weights) / 2, (grad + l2_grad) / scales

    penalties = _l1_penalties(doc_freqs) / scales
    weights = (
        _minimise_owlqn(
            loss_and_grad,
            penalties * is_sparse,
            initial_weights * scales,
            tolerance * penalties,
        )
        / scales
    )
    return weights, _sigmoid(_compute_margins(feature_sets, dense, weights)) - labels


def _compute_margins(
    feature_sets: FeatureSets, dense: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    dense_weights = weights[len(weights) - 1 - dense.shape[1] : -1]
    return feature_sets.sums(weights) + dense @ dense_weights + weights[-1]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _minimise_owlqn(
    loss_and_grad: Callable, penalties: np.ndarray, x: np.ndarray, grad_tol: np.ndarray
) -> np.ndarray:
    """Minimise the loss plus ``sum(penalties * abs(x))`` using OWL-QN (Andrew and Gao, 2007).

    Converges when no component of the pseudo-gradient exceeds ``grad_tol`` in magnitude.
    """
    loss, grad = loss_and_grad(x)
    history: deque = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        pseudo_grad = grad + np.where(
            x, penalties * np.sign(x), -np.clip(grad, -penalties, penalties)
        )
        if (np.abs(pseudo_grad) <= grad_tol).all():
            return x
        orthant = np.sign(np.where(x, x, -pseudo_grad))
        direction = _lbfgs_direction(pseudo_grad, history) * (orthant != 0)
        direction[(x == 0) & (direction * pseudo_grad < 0)] = 0
        while True:
            # Project onto the orthant: a penalized weight that would change sign is clamped to 0.
            step = np.where((x - direction) * orthant * penalties < 0, -x, -direction)
            trial_loss, trial_grad = loss_and_grad(x + step)
            if trial_loss + _dot(penalties * orthant, step) <= loss + 1e-4 * _dot(
                pseudo_grad, step
            ):
                break
            direction /= 2
        if _dot(step, grad_diff := (trial_grad - grad) * (step != 0)) > 0:
            history.append((step, grad_diff))
        x, loss, grad = x + step, trial_loss, trial_grad
    log.warning("A linear model has not settled after %d steps.", _MAX_ITERATIONS)
    return x


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient with the L-BFGS two-loop recursion."""
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose threading overhead would outweigh the speedup."""
    return np.einsum("i,i", left, right)
