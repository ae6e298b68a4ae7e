"""Table count sampling for the Pitman-Yor Chinese restaurant process.

Conditioned on the rest of the model, the probability that the `c` customers (observations) of a
dish (word type) occupy `t` tables is proportional to S(c, t) * weight ** t. S is the generalised
Stirling number, which sums over all seating arrangements, and the weight is the factor that the
restaurant (context) and its parent contribute per additional table (Buntine and Hutter, "A Bayesian
view of the Poisson-Dirichlet process", 2010). Sampling `t` directly resamples all customers of a
dish in one Gibbs step, at a cost that stays bounded for very frequent dishes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Above this customer count, use a binomial approximation with the same mean and variance.
_EXACT_CUSTOMERS = 512


def sample_table_counts(
    n_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, between 1 and its customer count."""
    n_tables = np.ones(len(n_customers), np.int64)
    weights = np.maximum(weights.astype(np.float64), 1e-300)
    sizes = np.minimum(n_customers, _EXACT_CUSTOMERS + 1).astype(np.uint16)
    indices_by_size = np.split(
        np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes))
    )

    log_stirling = _log_stirling(discount)
    for size, indices in enumerate(indices_by_size[2 : _EXACT_CUSTOMERS + 1], 2):
        if not len(indices):
            continue
        log_probs = np.arange(size, dtype=np.float64)[:, None] * np.log(
            weights[indices]
        )
        log_probs += log_stirling[size][:, None]
        log_probs -= log_probs.max(axis=0)
        cumulative = np.exp(log_probs, out=log_probs).cumsum(axis=0, out=log_probs)
        n_tables[indices] += (
            cumulative < rng.random(len(indices)) * cumulative[-1]
        ).sum(axis=0)

    use_approx = n_customers > _EXACT_CUSTOMERS
    n_tables[use_approx] += _sample_additional_tables(
        n_customers[use_approx] - 1, weights[use_approx], discount, rng
    )
    return n_tables


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> dict[int, np.ndarray]:
    """Return log S(c, t) for t from 1 to c, keyed by c. Cached for reuse by blocks and sweeps."""
    rows = {1: np.zeros(1)}
    for size in range(2, _EXACT_CUSTOMERS + 1):
        # Recurrence: the last customer either joins an existing table or starts a new one.
        log_existing = rows[size - 1] + np.log(size - 1 - discount * np.arange(1, size))
        rows[size] = np.logaddexp(
            np.r_[log_existing, -np.inf], np.r_[-np.inf, rows[size - 1]]
        )
    return rows


def _sample_additional_tables(
    n_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using a saddle-point approximation.

    The generating function is exp(weight / discount * (1 - gap ** discount)), where z = 1 - gap.
    """
    low = np.full(len(weights), -700.0)
    high = np.zeros(len(weights))
    for _ in range(50):
        log_gap = (low + high) / 2
        below_root = weights * -np.expm1(log_gap) > n_customers * np.exp(
            (1 - discount) * log_gap
        )
        low = np.where(below_root, log_gap, low)
        high = np.where(below_root, high, log_gap)
    gap = np.exp(low)
    mean = weights / discount * -np.expm1(discount * low)
    mean_minus_variance = n_customers * gap / (gap + (1 - discount) * (1 - gap))
    n_trials = np.round(mean**2 / np.maximum(mean_minus_variance, 1e-100)).clip(
        1, 2**60
    )
    samples = rng.binomial(n_trials.astype(np.int64), np.minimum(mean / n_trials, 1))
    return np.minimum(samples, n_customers)
