"""Approximate nearest neighbours by Euclidean distance, over a sharded, robust-pruned graph.

Vectors are hash-partitioned by id into size-bounded shards, so duplicates and dense clusters are
spread evenly. One graph is built per shard. Queries are sent to every shard in blocks, and the
per-shard results are merged into each query's top k.

Input tables have `vec_id` and `embedding` columns. Rows with a null id are dropped, as are vectors
that are null, empty or all zero, or that contain a null or non-finite component. The remaining
rows are deduplicated by id, keeping the greatest vector. Only vectors of the same dimension are
compared. Other columns are never read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, size

from milekeeper.llm.corpus import deduplicate_by_key
from milekeeper.llm.pruned_graph import beam_search, build_graph
from milekeeper.llm.words import positions_within_groups
from milekeeper.sources.scratch import stage

_VALID_EMBEDDING_FILTER = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's vectors and edges and a block of queries; returns each query's candidate points.
_CandidateGenerator = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]
]


@dataclass(frozen=True)
class VectorIndex:
    """A graph index with one row (`point`, `vec_ids`, `edges`) per distinct vector per shard."""

    points: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    relaxation: float = 1.2,
) -> VectorIndex:
    """Index all valid vectors. `beam_width` applies to the searches for candidate neighbours."""
    vectors = _filter_valid_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_size))

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, point_ids = np.unique(
            _lists_to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        point_ids = np.argsort(permutation)[point_ids]
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(point_ids, kind="stable")]
        return pa.table(
            {
                "shard": rows["shard"][: len(unique_vectors)],
                "dimensions": rows["dimensions"][: len(unique_vectors)],
                "point": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    np.r_[0, np.bincount(point_ids).cumsum()], vec_ids
                ),
                "embedding": _matrix_to_lists(unique_vectors),
                "edges": _matrix_to_lists(
                    build_graph(
                        _scale_to_shard(unique_vectors, unique_vectors),
                        degree,
                        beam_width,
                        relaxation,
                    )
                ),
            }
        )

    schema = """shard int, dimensions int, point int, vec_ids array<long>,
        embedding array<double>, edges array<int>"""
    sharded = vectors.withColumn(
        "shard", expr(f"int(pmod(xxhash64(vec_id), {num_shards}))")
    )
    grouped = sharded.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    return VectorIndex(stage(grouped.applyInArrow(build_shard, schema)), num_shards)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Find each valid query's approximate `k` nearest neighbours by beam search over all shards.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision distance between
    the original vectors. The row with the query's own id is excluded, and ties are broken by the
    smaller id. A query with fewer than `k` candidates returns them all, so an empty index returns
    no rows.
    """

    def generate_candidates(
        vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
    ) -> Iterable[np.ndarray]:
        beams = beam_search(
            _scale_to_shard(vectors, vectors),
            edges,
            _scale_to_shard(query_vectors, vectors),
            max(beam_width, k + 1),
        )
        return (beam[beam >= 0] for beam in beams)

    return _search(index, queries, k, block_size, generate_candidates)


def exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, block_size: int = 8192
) -> DataFrame:
    """Find the exact neighbours by brute force, with the same contract as `nearest_neighbours`."""

    def generate_candidates(
        vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
    ) -> Iterable[np.ndarray]:
        return [np.arange(len(vectors))] * len(query_vectors)

    return _search(index, queries, k, block_size, generate_candidates)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    matched = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return matched.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_size: int,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    queries = stage(_filter_valid_vectors(queries))
    num_blocks = max(1, math.ceil(queries.count() / block_size))

    def search_shard(points: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(points) and len(query_block)):
            return _RESULT_SCHEMA.empty_table()
        points = points.sort_by("point")
        vectors = _lists_to_matrix(points["embedding"])
        query_vectors = _lists_to_matrix(query_block["embedding"])
        ids_by_point = points["vec_ids"].combine_chunks()
        ids = ids_by_point.values.to_numpy()
        offsets = ids_by_point.offsets.to_numpy()
        # Each point's ids are sorted. Take the first k + 1, as one may be the query's own id.
        id_counts = np.minimum(np.diff(offsets), k + 1)
        candidates = generate_candidates(
            vectors, _lists_to_matrix(points["edges"]), query_vectors
        )
        results = []
        for query_id, query, point_ids in zip(
            query_block["vec_id"].to_numpy(), query_vectors, candidates
        ):
            distances = np.repeat(
                np.sqrt(np.square(vectors[point_ids] - query).sum(axis=1)),
                id_counts[point_ids],
            )
            vec_ids = ids[
                np.repeat(offsets[point_ids], id_counts[point_ids])
                + positions_within_groups(id_counts[point_ids])
            ]
            ranking = np.lexsort((vec_ids, distances))
            ranking = ranking[vec_ids[ranking] != query_id][:k]
            results.append(
                (np.full(len(ranking), query_id), vec_ids[ranking], distances[ranking])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
        )

    group_keys = "shard", "block", "dimensions"
    points = index.points.withColumn(
        "block", expr(f"explode(sequence(0, {num_blocks - 1}))")
    )
    replicated_queries = queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
        f"explode(sequence(0, {index.shards - 1})) AS shard",
    )
    cogrouped = points.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    deduplicated = deduplicate_by_key(
        typed.filter(_VALID_EMBEDDING_FILTER), "vec_id", "embedding"
    )
    return deduplicated.withColumn("dimensions", size("embedding"))


def _scale_to_shard(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Return float32 copies for graph traversal, normalised by the shard's median and spread."""
    centre = np.median(shard_vectors, axis=0)
    spread = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return ((vectors - centre) / spread).clip(-1e15, 1e15).astype(np.float32)


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
