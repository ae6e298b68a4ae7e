"""Graph algorithms on integer keys, with an iteration count logarithmic in the longest path.

Every iteration is staged to truncate lineage, so losing an executor recomputes only part of one
iteration. Only the final result is retained in scratch space.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from milekeeper.operators.joins import skew_join, lookup_join
from milekeeper.operators.sizes import fits_broadcast
from milekeeper.sources.scratch import stage, stage_with_metrics, temporary_staging

_JUMPS_PER_PASS = 3

# Scale the number of tasks and output files down as the graph contracts.
_EDGES_PER_TASK = 200_000


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow `source` to `target` edges, one per source, to the terminal node of each chain.

    Returns `source`, the final `target`, the `hops` to it, and `cyclic`. A source that lies on or
    leads into a cycle has a null target. Each iteration extends unresolved paths by pointer
    jumping, which multiplies the number of hops covered.
    """
    with temporary_staging(edges.sparkSession) as retain:
        return retain(_resolve_by_pointer_jumping(edges))


def _resolve_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    paths = stage(edges.selectExpr("source", "target", "1L AS hops", "false AS ended"))
    hop_limit = 1
    while True:
        successors = paths.selectExpr(
            "source AS target", "struct(target, hops, ended) AS onward"
        )
        extended = paths.filter("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            extended = skew_join(extended, successors, "target").selectExpr(
                "source",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        hop_limit *= _JUMPS_PER_PASS + 1
        paths, (max_resolved_hops,) = stage_with_metrics(
            paths.filter("ended").unionByName(extended), "max(if(ended, hops, 0))"
        )
        # All chains shorter than `hop_limit` are resolved. A longer one would contain a source
        # `hop_limit - 1` hops from its end, so without one every unresolved path leads to a cycle.
        if max_resolved_hops != hop_limit - 1:
            return paths.selectExpr(
                "source",
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
                "NOT ended AS cyclic",
            )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the `component` ID of each `node` connected to another by a `source`-`target` edge.

    The ID is one of the component's nodes. Uses randomised contraction (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each iteration merges every node with a
    neighbour chosen by hash, so the graph shrinks geometrically regardless of topology or node IDs.
    """
    with temporary_staging(input_edges.sparkSession) as retain:
        mappings = []
        edges, (edge_count,) = stage_with_metrics(
            _distinct_edges(input_edges), "count(*)"
        )
        while edge_count:
            num_partitions = math.ceil(edge_count / _EDGES_PER_TASK)
            mapping = stage(
                _select_leaders(edges, seed=len(mappings)).coalesce(num_partitions)
            )
            mappings.append(mapping)
            for endpoint in ("source", "target"):
                leaders = mapping.toDF(endpoint, f"{endpoint}_leader")
                edges = skew_join(edges, leaders, endpoint)
            edges = edges.selectExpr(
                "source_leader AS source", "target_leader AS target"
            )
            edges, (edge_count,) = stage_with_metrics(
                _distinct_edges(edges).coalesce(num_partitions), "count(*)"
            )

        return retain(
            _compose_merges(mappings) if mappings else edges.toDF("node", "component")
        )


def _compose_merges(mappings: list[DataFrame]) -> DataFrame:
    """Compose successively smaller contraction mappings to get each node's final component.

    Large mappings are composed smallest first, so that each is shuffled only once. Once they are
    small enough to broadcast, the remaining mappings are applied in a single pass.
    """
    components, *remaining = mappings
    if remaining and not fits_broadcast(remaining[0]):
        remaining = [_compose_merges(remaining)]
    for mapping in remaining:
        components = lookup_join(
            components, mapping.toDF("component", "later"), "component"
        )
        components = components.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components


def _distinct_edges(input_edges: DataFrame) -> DataFrame:
    edges = input_edges.filter("source <> target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return edges.distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_node = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    return (
        edges.selectExpr(
            f"{min_hash_node} AS candidate", "explode(array(source, target)) AS node"
        )
        .groupBy("node")
        .agg(expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component"))
    )
