import math

import numpy as np
import pytest

from deskpulse.llm.neighbours import (
    Grid,
    build_index,
    estimate_cells_for_recall,
    search,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    return [
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vector), candidate_id)
                for candidate_id, vector in vectors.items()
                if candidate_id != query_id
            )[:k],
            1,
        )
    ]


def test_traverse_yields_non_empty_cells_in_distance_order():
    rng = np.random.default_rng(0)
    left_centroids = rng.random((5, 2))
    right_centroids = rng.random((7, 3))
    query = rng.random(5)
    cell_sizes = rng.integers(0, 3, 35)
    distances = [
        math.dist(query, [*left, *right])
        for left in left_centroids
        for right in right_centroids
    ]
    grid = Grid((left_centroids, right_centroids), cell_sizes, block_rows=8)
    assert list(grid.traverse(query)) == [
        cell for cell in np.argsort(distances) if cell_sizes[cell]
    ]


def test_skewed_cell_is_split_into_blocks_and_all_are_probed():
    grid = Grid(
        (np.zeros((1, 1)), np.array([[0.0], [9.0]])), np.array([30, 10_000]), 1000
    )
    blocks = grid.blocks(np.ones(10_000, np.int64), np.arange(10_000))
    assert np.bincount(blocks).max() < 1200
    assert set(blocks) == set(grid.visits(np.array([0.0, 9.0]), 1, 1)[0])


@pytest.mark.parametrize(("spread", "most_visited"), [(0.2, 0.25), (100, 1)])
def test_estimated_cell_count_meets_target_recall(spark, spread, most_visited):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 1, (30, 16))[rng.integers(0, 30, 3000)] + rng.normal(
        0, spread, (3000, 16)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    index = build_index(embeddings_df, sample_rows=1000, block_rows=256)
    n_cells = estimate_cells_for_recall(index)
    actual = collect_rows(
        search(index, embeddings_df.filter("vec_id % 20 = 0"), n_cells)
    )
    expected = brute_force_knn(vectors, list(range(0, 3000, 20)), 10)
    assert index.grid.sizes.sum() == 3000 and n_cells < most_visited * len(
        index.grid.sizes
    )
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


def test_probing_all_cells_is_exact_with_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate((rng.integers(1, 3, (150, 3)) + 4096.0).tolist(), -20))
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, vectors[0]),
        *enumerate(invalid_vectors, 1000),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, "embeddings", rows), "vector", "cell", "rank", "block"
    )
    result_df = search(
        build_index(embeddings_df, block_rows=16), embeddings_df, n_cells=100, k=25
    )
    assert_same_rows(result_df, brute_force_knn(vectors, list(vectors), 25))


def test_small_index_returns_all_neighbours_regardless_of_n_cells(spark):
    vectors = {1: [1.0], 2: [4.0], 3: [9.0]}
    embeddings_df = table(spark, "embeddings", vectors.items())
    assert_same_rows(
        search(build_index(embeddings_df), embeddings_df, n_cells=1),
        brute_force_knn(vectors, [1, 2, 3], 10),
    )
