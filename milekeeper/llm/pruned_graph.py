"""Nearest neighbour graph for one shard of vectors, built and searched within a single task.

Based on Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search on a
single node", 2019. Points are inserted and searched in batches so that every step is vectorised.
Edges are stored as a matrix with one row of neighbour indices per point; -1 marks an empty slot.
"""

from __future__ import annotations

import numpy as np

from milekeeper.llm.words import positions_within_groups

_BATCH_SIZE = 256

# Start from the nearest of several entry points so that searches don't all stall in one cluster.
_NUM_ENTRY_POINTS = 32

# A beam has plateaued if the distances in its last three quarters differ by less than this factor.
_BEAM_PLATEAU_RATIO = 1.01

# Each beam entry packs the distance bits, the point index and an expanded flag into one integer.
_EMPTY_SLOT = np.int64(2**63 - 1)


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph and return its out-edges. Points must be distinct and in random order.

    Each new point is linked in both directions to a pruned subset of the points expanded while
    searching the current graph for it. An extra edge from each point to the next guarantees that
    every point is reachable.
    """
    n_points = len(points)
    edges = np.full((n_points, 2 * degree), -1, np.int32)
    start = 1
    while start < n_points:
        new_ids = np.arange(start, min(2 * start, start + _BATCH_SIZE, n_points))
        _, candidates = _search_batch(
            points[:start], edges, points[new_ids], beam_width
        )
        edges[new_ids, :degree] = robust_prune(
            points, new_ids, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_ids, degree, alpha)
        start += len(new_ids)

    overflow = np.flatnonzero(edges[:, degree] >= 0)
    edges[overflow, :degree] = robust_prune(
        points, overflow, edges[overflow], degree, alpha
    )
    edges[:, degree] = (np.arange(n_points) + 1) % n_points
    edges[(edges[:, :degree] == edges[:, [degree]]).any(axis=1), degree] = -1
    return edges[:, : degree + 1]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` approximate nearest neighbours of each query, nearest first.

    A dense cluster can fill the beam with nearly equidistant points and evict every path to a
    closer one. Affected queries are retried with a wider beam.
    """
    beams = []
    for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
        beam, _ = _search_batch(points, edges, batch, beam_width)
        quartile_dist, max_dist = (
            np.linalg.norm(points[beam[:, i]] - batch, axis=1)
            for i in (beam_width // 4, -1)
        )
        plateaued = (beam[:, -1] >= 0) & (
            max_dist < _BEAM_PLATEAU_RATIO * quartile_dist
        )
        if plateaued.any():
            beam[plateaued] = beam_search(
                points, edges, batch[plateaued], 4 * beam_width
            )[:, :beam_width]
        beams.append(beam)
    return np.vstack(beams)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each source from its row of candidates.

    Candidates are considered nearest first. One is pruned if it is closer to an already selected
    neighbour than to the source by a factor of `alpha`. Candidates that would also qualify with
    `alpha` = 1 take priority, so that a dense cluster cannot fill the slots needed for edges
    leading out of it.
    """
    selected = np.full((len(sources), degree), -1, np.int32)
    for start in range(0, len(sources), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        deltas = points[candidates[batch]] - points[sources[batch], None]
        dot_products = deltas @ deltas.swapaxes(1, 2)
        sq_dist = np.einsum("pcc->pc", dot_products)
        rank = np.where(candidates[batch] < 0, np.inf, sq_dist.astype(np.float64))
        penalised_rank = rank + sq_dist.max()
        row = np.arange(len(rank))
        for slot in range(degree):
            best = rank.argmin(axis=1)
            selected[batch, slot] = np.where(
                rank[row, best] < np.inf, candidates[batch][row, best], -1
            )
            sq_dist_to_best = (
                sq_dist + sq_dist[row, best, None] - 2 * dot_products[row, best]
            )
            np.maximum(rank, penalised_rank, out=rank, where=sq_dist_to_best < sq_dist)
            rank[alpha**2 * sq_dist_to_best <= sq_dist] = np.inf
            rank[row, best] = np.inf
    return selected


def _search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and all points expanded during its search."""
    beam = np.full((len(queries), beam_width), _EMPTY_SLOT)
    # The extra sentinel column makes empty slots (-1) count as already seen.
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    active = np.arange(len(queries))
    expanded_by_step = []
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        row, slot = np.nonzero(~seen[active[:, None], candidates])
        query_idx = active[row]
        point_idx = candidates[row, slot]
        seen[query_idx, point_idx] = True
        deltas = points.take(point_idx, axis=0) - queries.take(query_idx, axis=0)
        dist_bits = (
            np.einsum("pd,pd->p", deltas, deltas).view(np.int32).astype(np.int64)
        )
        new_entries = np.full(candidates.shape, _EMPTY_SLOT)
        new_entries[row, slot] = dist_bits << 32 | point_idx << 1
        beam[active] = np.sort(np.hstack([beam[active], new_entries]))[:, :beam_width]

        next_slot = (beam[active] & 1).argmin(axis=1)
        has_unexpanded = beam[active, next_slot] & 1 == 0
        active = active[has_unexpanded]
        next_slot = next_slot[has_unexpanded]
        beam[active, next_slot] |= 1
        expanded = np.full(len(queries), -1, np.int32)
        expanded[active] = beam[active, next_slot].astype(np.int32) >> 1
        expanded_by_step.append(expanded)
        candidates = edges[expanded[active]]
    return beam.astype(np.int32) >> 1, np.column_stack(expanded_by_step)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new points in place, and prune any rows that overflow."""
    row, slot = np.nonzero(edges[new_ids] >= 0)
    edge_targets = edges[new_ids[row], slot]
    targets, n_incoming = np.unique(edge_targets, return_counts=True)
    incoming = np.full((len(targets), n_incoming.max()), -1, np.int32)
    slots = np.repeat(np.arange(len(targets)), n_incoming), positions_within_groups(
        n_incoming
    )
    incoming[slots] = new_ids[row][np.argsort(edge_targets, kind="stable")]

    capacity = edges.shape[1]
    merged = -np.sort(-np.hstack([edges[targets], incoming]))
    overflow = merged[:, capacity] >= 0
    pruned = robust_prune(points, targets[overflow], merged[overflow], degree, alpha)
    merged[overflow] = -1
    merged[overflow, :degree] = pruned
    edges[targets] = merged[:, :capacity]
