"""In-memory suffix sorting for one bucket, run within a single task."""

from __future__ import annotations

import numpy as np

from milekeeper.llm.words import positions_within_groups


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and a mask of where runs of equal rows start.

    Implements the three-way radix quicksort of Bentley and Sedgewick, "Fast algorithms for sorting
    and searching strings", 1997, treating eight bytes as one character. Each partition is split
    around a pivot character, and only rows equal to the pivot advance to their next character. All
    active partitions are split together, so the loop runs once per recursion level.
    """
    n_rows = len(strings)
    width = -(-strings.shape[1] // 8)
    padded = np.zeros((n_rows, 8 * width), np.uint8)
    padded[:, : strings.shape[1]] = strings
    characters = padded.view(">u8").T.astype(np.uint64, order="C").ravel()

    order = np.empty(n_rows, np.intp)
    starts_run = np.zeros(n_rows, bool)
    rng = np.random.default_rng(0)
    # Each cursor indexes a row's current character. An active partition's cursors are contiguous.
    cursors = np.arange(n_rows)
    start = np.array([0])
    size = np.array([n_rows])
    depth = np.array([0])
    while len(cursors):
        current = characters[cursors]
        offsets = np.cumsum(size) - size
        a, b, c = current[offsets + (rng.random((3, len(size))) * size).astype(np.intp)]
        pivot = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), size
        )
        less, equal = current < pivot, current == pivot
        n_less, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.intp) for mask in (less, equal)
        )

        cursors = np.concatenate(
            [
                cursors.compress(less),
                cursors.compress(equal) + n_rows,
                cursors.compress(current > pivot),
            ]
        )
        start = np.concatenate([start, start + n_less, start + n_less + n_equal])
        size = np.concatenate([n_less, n_equal, size - n_less - n_equal])
        depth = np.concatenate([depth, depth + 1, depth])

        is_active = (size > 1) & (depth < width)
        is_done = ~is_active & (size > 0)
        if is_done.any():
            is_active_row = np.repeat(is_active, size)
            positions = np.repeat(
                start[is_done], size[is_done]
            ) + positions_within_groups(size[is_done])
            order[positions] = cursors[~is_active_row] % n_rows
            starts_run[start[is_done]] = True
            cursors = cursors[is_active_row]
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
    return order, starts_run


def longest_shared_prefixes(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each sorted byte row's longest common prefix (LCP) length with any other row."""
    differs = sorted_rows[1:] != sorted_rows[:-1]
    lcp_with_next = np.where(
        differs.any(axis=1), differs.argmax(axis=1), sorted_rows.shape[1]
    )
    return np.maximum(np.r_[0, lcp_with_next], np.r_[lcp_with_next, 0])
