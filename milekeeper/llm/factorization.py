"""A factorization machine over binary features (Rendle, "Factorization machines", 2010).

Rows use sparse coordinate (COO) format: the equal-length arrays `feature_idx` and `row_idx` give
the feature and row index of each non-zero entry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from milekeeper.llm.words import run_starts

_BATCH_SIZE = 256
_MIN_STEPS = 600
_MIN_EPOCHS = 3
_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.2
_FACTOR_INIT_SCALE = 0.02
_REPLAY_COUNT = 32

# Penalties decay as a parameter grows, halving at this magnitude, to avoid over-shrinking it.
_PENALTY_DECAY_SCALE = 0.5

# Factor updates are correlated within a row and across frequent features, and would overshoot. Use
# smaller steps for rows with more factors than this, and for features in this fraction of the rows.
_FULL_STEP_FACTORS = 8
_HALF_STEP_SHARE = 1 / 32


class FactorizationMachine(NamedTuple):
    """Models log odds as a bias plus a weight per feature and a factor dot product per pair."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(
        self, feature_idx: np.ndarray, row_idx: np.ndarray, rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sum. Pairwise interactions take linear time."""
        squared_norms = _squared_norms(self.factors)
        has_factors = (squared_norms > 0)[feature_idx]
        factor_sums = _scatter_add(
            self.factors, feature_idx[has_factors], row_idx[has_factors], rows
        )
        linear_terms = np.bincount(
            row_idx, (self.weights - squared_norms / 2)[feature_idx], rows
        )
        return (
            sigmoid(self.bias + linear_terms + _squared_norms(factor_sums) / 2),
            factor_sums,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    get_features: Callable[[int], np.ndarray],
    labels: np.ndarray,
    feature_counts: np.ndarray,
    weight_penalties: np.ndarray,
    factor_penalties: np.ndarray,
    rank: int,
    dropout: float,
    seed: int,
) -> FactorizationMachine:
    """Minimise the log loss with mini-batch AdaGrad, cycling through all rows.

    `feature_counts` is the number of rows with each feature. The penalties apply to a feature's
    absolute weight and factor norm, so both are exactly zero for uninformative features. Dropping a
    `dropout` fraction of each example's features lets a predictive feature contribute on its own,
    even if it rarely occurs alone.

    The factors of a pair get their gradients only from each other. The first half of the steps is
    therefore a warm-up: their penalty ramps up, and they also train on replayed high-error rows.
    """
    rng = np.random.default_rng(seed)
    n_rows = len(labels)
    n_features = len(feature_counts)
    prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    if not n_features or labels.min() == labels.max():
        return FactorizationMachine(
            prior, np.zeros(n_features), np.zeros((n_features, rank))
        )

    n_steps = max(_MIN_STEPS, math.ceil(_MIN_EPOCHS * n_rows / _BATCH_SIZE))
    order = np.concatenate(
        [rng.permutation(n_rows) for _ in range(n_steps * _BATCH_SIZE // n_rows + 1)]
    )
    bias = _WeightOptimizer(np.zeros(1))
    weights = _WeightOptimizer(weight_penalties)
    factors = _FactorOptimizer(feature_counts, n_rows, factor_penalties, rank, rng)
    replay_weights = np.full(n_rows, 1e-3)
    for step in range(n_steps):
        epochs = step * _BATCH_SIZE / n_rows
        warmup = min(1, 2 * (step + 1) / n_steps)
        rows = order[step * _BATCH_SIZE :][:_BATCH_SIZE]
        if warmup < 1:
            rows = np.r_[
                rows,
                rng.choice(
                    n_rows, _REPLAY_COUNT, p=replay_weights / replay_weights.sum()
                ),
            ]
        feature_ids, feature_idx, row_idx = _build_sparse_batch(
            [get_features(i) for i in rows], dropout, rng
        )
        model = FactorizationMachine(
            prior + bias.values(0, epochs),
            weights.values(feature_ids, epochs),
            factors.values(feature_ids),
        )
        probability, factor_sums = model.predict(feature_idx, row_idx, len(rows))
        error = probability - labels[rows]
        replay_weights[rows] = np.square(error) + 1e-9

        non_replay_error = error * (np.arange(len(rows)) < _BATCH_SIZE)
        bias.learn(0, non_replay_error.sum())
        weights.learn(feature_ids, np.bincount(feature_idx, non_replay_error[row_idx]))

        n_active_factors = np.bincount(
            row_idx, (_squared_norms(model.factors) > 0)[feature_idx], len(rows)
        )
        error /= np.maximum(n_active_factors / _FULL_STEP_FACTORS, 1)
        gradient = _scatter_add(
            error[:, None] * factor_sums,
            row_idx,
            feature_idx,
            len(feature_ids),
            np.float32,
        )
        gradient -= (
            np.bincount(feature_idx, error[row_idx]).astype(np.float32)[:, None]
            * model.factors
        )
        factors.learn(feature_ids, gradient, np.bincount(feature_idx) * warmup**2)

    epochs = n_steps * _BATCH_SIZE / n_rows
    return FactorizationMachine(
        prior + bias.values(0, epochs),
        weights.values(slice(None), epochs),
        factors.table,
    )


class _WeightOptimizer:
    """Regularised dual averaging: weights come from soft-thresholding the accumulated gradients."""

    def __init__(self, penalties: np.ndarray) -> None:
        self._penalties = penalties
        self._sums = np.zeros(len(penalties))
        self._squares = np.full(len(penalties), 1e-3)
        self._latest = np.zeros(len(penalties))

    def values(self, indices: np.ndarray | slice | int, epochs: float) -> np.ndarray:
        """Update and return the weights at `indices`, with the penalty accrued over `epochs`."""
        sums = self._sums[indices]
        threshold = epochs * _decay_penalties(
            self._penalties[indices], np.abs(self._latest[indices])
        )
        shrunk_sums = np.sign(sums) * np.maximum(np.abs(sums) - threshold, 0)
        self._latest[indices] = values = (
            _LEARNING_RATE * shrunk_sums / np.sqrt(self._squares[indices])
        )
        return values

    def learn(self, indices: np.ndarray | int, gradient: np.ndarray) -> None:
        self._sums[indices] -= gradient
        self._squares[indices] += np.square(gradient)


class _FactorOptimizer:
    """AdaGrad for randomly initialised factors, spreading each penalty over feature occurrences."""

    def __init__(
        self,
        feature_counts: np.ndarray,
        rows: int,
        penalties: np.ndarray,
        rank: int,
        rng: np.random.Generator,
    ) -> None:
        self.table = rng.standard_normal((len(feature_counts), rank), np.float32)
        self.table *= _FACTOR_INIT_SCALE
        self._rates = np.float32(
            _FACTOR_LEARNING_RATE / (1 + feature_counts / rows / _HALF_STEP_SHARE)
        )
        self._parts = np.float32(penalties / feature_counts)
        self._squares = np.ones(len(feature_counts), np.float32)

    def values(self, indices: np.ndarray) -> np.ndarray:
        return self.table.take(indices, axis=0)

    def learn(
        self, indices: np.ndarray, gradient: np.ndarray, penalty_scale: np.ndarray
    ) -> None:
        squares = self._squares[indices] + _squared_norms(gradient) / gradient.shape[1]
        rate = self._rates[indices] / np.sqrt(squares)
        updated = self.values(indices) - rate[:, None] * gradient
        norm = np.sqrt(_squared_norms(updated)) + 1e-12
        shrinkage = np.maximum(
            1
            - rate
            * _decay_penalties(self._parts[indices], norm)
            * penalty_scale
            / norm,
            0,
        )
        self._squares[indices], self.table[indices] = (
            squares,
            updated * np.float32(shrinkage)[:, None],
        )


def _decay_penalties(penalties: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
    return penalties / (1 + magnitudes / _PENALTY_DECAY_SCALE)


def _build_sparse_batch(
    rows: list[np.ndarray], dropout: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply dropout and return the distinct feature ids, indices into those ids, and row indices."""
    packed = np.concatenate(
        [row.astype(np.int64) << 32 | i for i, row in enumerate(rows)]
    )
    packed = np.sort(packed[rng.random(len(packed), np.float32) >= dropout])
    is_first = run_starts(packed >> 32)
    return packed[is_first] >> 32, np.cumsum(is_first) - 1, packed & 2**32 - 1


def _scatter_add(
    vectors: np.ndarray,
    source_idx: np.ndarray,
    target_idx: np.ndarray,
    n_targets: int,
    dtype: type = float,
) -> np.ndarray:
    """Sum the vectors at `source_idx`, grouped by `target_idx`."""
    sums = [
        np.bincount(target_idx, column[source_idx], n_targets) for column in vectors.T
    ]
    return np.stack(sums, axis=1, dtype=dtype)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
