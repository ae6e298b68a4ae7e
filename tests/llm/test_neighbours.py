import math

import numpy as np
import pyarrow as pa
import pytest

from milekeeper.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from milekeeper.llm.pruned_graph import robust_prune
from tests.llm.samples import table


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def test_pruning_keeps_one_edge_per_direction():
    points = np.float32([[0, 0], [1, 0], [1.1, 0], [2, 0], [0, 3], [-4, 0]])
    assert robust_prune(
        points, np.array([0]), np.array([[5, 3, -1, 2, 1, 4]]), 4, 1.2
    ).tolist() == [[1, 4, 5, -1]]


def test_recall_with_duplicate_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 32))
    matrix[1::3] = matrix[1]
    matrix[2::6] = rng.normal(0, 0.02, (1000, 32))
    matrix = matrix.astype(np.float32)
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors_df, shard_size=2000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")

    expected = []
    for query_id in range(0, 6000, 50):
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        nearest_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:10]
        expected += [
            (query_id, rank, i, pytest.approx(distances[i], rel=1e-12))
            for rank, i in enumerate(nearest_ids, 1)
        ]
    exact_df = exact_neighbours(index, queries_df)
    assert sorted(map(tuple, exact_df.collect())) == expected
    assert (
        recall(nearest_neighbours(index, queries_df, block_size=50), exact_df) >= 0.97
    )
    assert index.points.selectExpr("sum(size(vec_ids))").first()[0] == 6000


def test_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    vectors = [
        (0, [1, 0]),
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [1, -2]),
        (3, [2.0**120, 0]),
        (4, [1, 0, 0]),
        (None, [1, 0]),
    ]
    vectors = create_vectors_df(spark, vectors + list(enumerate(invalid_vectors, 10)))
    neighbours_df = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0**120),
    ]


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_row_df).count() == 0
    assert nearest_neighbours(build_index(single_row_df), empty_df).count() == 0
