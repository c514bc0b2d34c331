"""Test projection forests and approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import table
from tillsight.llm import queries
from tillsight.llm.neighbours import SearchConfig, build_index, search_index
from tillsight.llm.projection_forest import ProjectionForest
from tillsight.operators.frames import create_literal_frame

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return rows


def assert_high_recall(
    actual: list, vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> None:
    expected = brute_force_neighbours(vectors, query_ids, k)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_shared_queue_visits_each_leaf_once_starting_with_query_leaves():
    vectors = np.random.default_rng(0).normal(size=(300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = ProjectionForest.from_bytes(
        ProjectionForest.grow(
            np.arange(300), vectors, trees=3, leaf_size=10, seed=0
        ).to_bytes()
    )
    visited = np.column_stack(list(forest.visits(forest.vectors[:5])))
    for query_idx, leaves in enumerate(visited):
        assert sorted(leaves) == list(range(3 * 16))
        assert (forest.leaves[leaves[:3]] == query_idx).any(axis=1).all()


def test_clustered_vectors_reach_target_recall_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 80, axis=0) + 0.2 * rng.normal(
        size=(8000, 32)
    )
    forest = ProjectionForest.grow(
        np.arange(8000), vectors, trees=16, leaf_size=24, seed=0
    )
    visits, recall = forest.calibrate(k=10, target_recall=0.95, seed=0)
    assert recall >= 0.95 and visits * forest.leaves.shape[1] < 800


def test_recall_with_varying_norms_duplicate_vectors_and_multiple_query_blocks(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(9000, 16)) * rng.lognormal(0, 0.4, size=(9000, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_literal_frame(spark, vectors.items(), SCHEMA)
    config = SearchConfig(k=10, trees=8, query_block_bytes=10_000)
    index = build_index(df, config)
    assert index.selectExpr(
        "sum(size)", "count(*) > 1", "min(recall) >= 0.96"
    ).first() == (9000, True, True)
    actual = search_index(index, df.filter("vec_id % 50 = 0"), config).collect()
    assert_high_recall(actual, vectors, list(range(0, 9000, 50)), 10)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_2d = {
        -20: [1.0, 0.0],
        1: [2.0, 5.0],
        2: [2.0, -1.0],
        3: [2.0, 5.0],
        4: [-1.0, -0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *valid_2d.items(),
        (1, [2.0, 5.0]),
        (2, [1.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, start=10),
    ]
    valid_3d = {30: [1.0, 1.0, 1.0], 31: [0.0, 0.0, 2.0]}
    df = create_literal_frame(spark, [*rows, *valid_3d.items()], SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS shard"
    )
    actual = search_index(build_index(df), df).collect()
    assert_same_rows(
        actual,
        brute_force_neighbours(valid_2d, list(valid_2d), 20)
        + brute_force_neighbours(valid_3d, list(valid_3d), 20),
    )


def test_empty_index_returns_no_neighbours(spark):
    empty_df = create_literal_frame(spark, [], SCHEMA)
    assert search_index(
        build_index(empty_df), create_literal_frame(spark, [(1, [1.0])], SCHEMA)
    ).isEmpty()


def test_query_meets_recall_target(spark, medium_data):
    vectors = dict(table(medium_data, "embeddings", "vec_id", "embedding"))
    actual = queries.nearest_neighbours(spark, medium_data).collect()
    assert_high_recall(
        actual, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
