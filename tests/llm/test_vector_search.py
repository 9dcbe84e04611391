"""Tests for cover tree vector search against a brute-force reference."""

import duckdb
import numpy as np
import pytest

from tests.support import create_df, collect_sorted_tuples
from tillguard.llm import queries
from tillguard.llm.cover_tree import CoverTree, DualTreeSearch, l2_norms
from tillguard.llm.statements import NEAREST_EMBEDDINGS
from tillguard.llm.vector_search import top_inner_products

VECTOR_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<double>",
    "id": "int",
    "cell": "int",
    "score": "int",
}


def create_vectors_df(spark, rows):
    return create_df(
        spark, VECTOR_SCHEMA, [(*row, 0, 0, 0) for row in rows]
    ).repartition(3)


def brute_force_top_k(points, query_ids, k):
    rankings = {
        query_id: np.lexsort((np.arange(len(points)), -(points @ points[query_id])))
        for query_id in query_ids
    }
    return [
        (query_id, rank, neighbour_id, points[neighbour_id] @ points[query_id])
        for query_id, ranked_ids in rankings.items()
        for rank, neighbour_id in enumerate(ranked_ids[ranked_ids != query_id][:k], 1)
    ]


def make_clustered_points(size):
    """Generate clustered integer-valued points, a third of which are duplicates of the first."""
    rng = np.random.default_rng(4)
    points = rng.integers(-90, 90, (12, 4))[rng.integers(12, size=size)] + rng.integers(
        -4, 5, (size, 4)
    )
    points[::3] = points[0]
    return points.astype(float)


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree(
        np.arange(600), np.random.default_rng(1).normal(size=(600, 3)), leaf_size=5
    )
    stack = [tree.root]
    while stack:
        node = stack.pop()
        assert (
            l2_norms(tree.points[node.rows] - node.centre).max() <= node.radius + 1e-12
        )
        if node.children:
            centres = np.array([child.centre for child in node.children])
            distances = l2_norms(centres[:, None] - centres)[
                ~np.eye(len(centres), dtype=bool)
            ]
            assert np.array_equal(centres[0], node.centre)
            assert distances.min() >= max(child.radius for child in node.children)
            stack += node.children
    assert sorted(tree.ids) == list(range(600))


def test_dual_tree_search_is_exact_and_prunes_most_pairs():
    points = make_clustered_points(3000)
    query_ids = np.arange(0, 3000, 10)
    trees = CoverTree(query_ids, points[query_ids], 8), CoverTree(
        np.arange(3000), points, 16
    )
    search = DualTreeSearch(*trees, k=5, floors=np.full(len(query_ids), -np.inf))
    expected = [
        (query_id, neighbour_id, score)
        for query_id, _, neighbour_id, score in brute_force_top_k(points, query_ids, 5)
    ]
    assert sorted(zip(*search.results())) == sorted(expected)
    assert search.scored_pairs < len(query_ids) * len(points) / 3


def test_ranking_is_exact_across_multiple_cells_and_blocks(spark):
    points = make_clustered_points(400)
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=30, block_numbers=100
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        points, range(0, 400, 2), 30
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan")]),
        (4, [float("-inf"), 1.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *invalid_rows,
            (5, [1.0, 2.0]),
            (6, [3.0]),
            (6, [3.0]),
            (7, []),
            (8, [-1.0] * 5000),
        ],
    )
    assert collect_sorted_tuples(
        top_inner_products(
            vectors_df.filter("coalesce(vec_id, 0) < 7"), vectors_df, k=9
        )
    ) == [
        (5, 1, 6, 3),
        (5, 2, 6, 3),
        (5, 3, 7, 0),
        (5, 4, 8, -3),
        (6, 1, 5, 3),
        (6, 2, 7, 0),
        (6, 3, 8, -3),
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        collect_sorted_tuples(top_inner_products(single_row_df, empty_df, 3))
        == collect_sorted_tuples(top_inner_products(empty_df, single_row_df, 3))
        == []
    )


def test_sample_results_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(NEAREST_EMBEDDINGS).fetchall())
    assert (
        collect_sorted_tuples(queries.nearest_embeddings(spark, sample_folder))
        == expected
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_inner_products(
            create_vectors_df(spark, []), create_vectors_df(spark, []), 0
        )
