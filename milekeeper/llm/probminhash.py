"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

Signatures use the interleaved form of ProbMinHash1 (Ertl, "ProbMinHash: a class of
locality-sensitive hash algorithms for the (probability) Jaccard similarity", 2020). The similarity
is defined in Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions", 2018. For texts with no repeated shingles it equals the standard Jaccard index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milekeeper.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    positions_within_groups,
    split_words,
)

# Shingle hashes leave the high bits free for the text index, so a single sort groups by both.
_KEY_BITS = 48

# Maximum size of the text-by-shingle block used in each matrix multiplication.
_CELLS_PER_PRODUCT = 2**20


class Shingles(NamedTuple):
    """Distinct shingles of a batch of texts, sorted by text and key. Weights sum to 1 per text."""

    owner: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.keys[text_slice], self.weights[text_slice]


def compute_weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Return each text's shingles of `size` lowercased words, weighted by 1 + log(count).

    A text with fewer words, including an empty text, produces a single padded shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, size)
    starts = np.cumsum(lengths) - lengths
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[starts[words.owner] + positions_within_groups(words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]

    text_idx = np.repeat(np.arange(len(texts)), lengths - size + 1)
    keys = mix64(
        hashes[starts[text_idx] + positions_within_groups(lengths - size + 1)]
    ) >> (64 - _KEY_BITS)
    packed, counts = np.unique(
        text_idx.astype(np.uint64) << _KEY_BITS | keys, return_counts=True
    )
    text_idx = (packed >> _KEY_BITS).astype(np.intp)
    weights = 1 + np.log(counts)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    weights /= np.bincount(text_idx, weights)[text_idx]
    return Shingles(text_idx, packed % 2**_KEY_BITS, weights, offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one signature per text. Registers match with probability equal to the similarity.

    Each shingle drives a Poisson process, seeded by its key, with its weight as the rate. Each
    arrival is assigned to a random register, which stores the shingle with the earliest arrival.
    A shingle is dropped once its time exceeds that of every register of its text, since it can no
    longer update any of them.
    """
    min_times = np.full(shingles.texts * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    text_idx, keys, weights, _ = shingles
    times, n_draws = np.zeros(len(keys)), 0
    while len(keys):
        # Short texts need many arrivals per shingle, so draw them in batches of increasing size.
        draw_idx = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        bits = mix64(keys + (draw_idx * GOLDEN_GAMMA)[:, None])
        arrivals = np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / -weights
        for arrival in arrivals:
            arrival += times
            times = arrival
        register = text_idx * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, register.ravel(), arrivals.ravel())
        updates = np.flatnonzero(min_times[register] == arrivals)
        signatures[register.ravel()[updates]] = keys[updates % len(keys)]

        active = np.flatnonzero(
            times < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        keys = keys[active]
        weights = weights[active]
        times = times[active]
        n_draws += len(draw_idx)
    return signatures.reshape(-1, n_registers)


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket hash per text and band, salted so that bands do not share buckets."""
    buckets = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for register in signatures.reshape(len(signatures), -1, n_bands).swapaxes(0, 1):
        buckets = mix64(buckets + register)
    return buckets.view(np.int64)


def probability_jaccard(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Return the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i])."""
    (left_keys, x), (right_keys, y) = shingles.of(left_idx), shingles.of(right_idx)
    match_idx = right_keys.searchsorted(left_keys).clip(max=len(y) - 1)
    is_shared = right_keys[match_idx] == left_keys
    x, y = x[is_shared], y[match_idx[is_shared]]
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def similarity_bounds(shingles: Shingles, n_targets: int) -> np.ndarray:
    """Return upper bounds on each text's similarity to the other texts in the first `n_targets`.

    If shared shingles account for fractions a and b of two texts' weights, their similarity is at
    most 1 / (1 / a + 1 / b - 1). The bound is exact if neither text repeats a shingle.
    """
    _, key_idx, counts = np.unique(
        shingles.keys, return_inverse=True, return_counts=True
    )
    is_shared = counts[key_idx] > 1
    text_idx = shingles.owner[is_shared]
    weights = shingles.weights[is_shared]
    block_width = _CELLS_PER_PRODUCT // shingles.texts
    block_idx, col_idx = np.divmod(
        (np.cumsum(counts > 1) - 1)[key_idx[is_shared]], block_width
    )
    share_a, share_b = np.zeros((2, shingles.texts, n_targets))
    for block in range(block_idx.max(initial=-1) + 1):
        in_block = block_idx == block
        block_weights = np.zeros((shingles.texts, col_idx[in_block].max() + 1))
        block_weights[text_idx[in_block], col_idx[in_block]] = weights[in_block]
        present = np.sign(block_weights)
        share_a += block_weights @ present[:n_targets].T
        share_b += present @ block_weights[:n_targets].T
    return share_a * share_b / np.maximum(share_a + share_b - share_a * share_b, 1e-300)
