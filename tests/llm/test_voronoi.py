import math

import numpy as np
import pyarrow as pa
import pytest

from backissue.llm import voronoi
from backissue.llm.voronoi import top_k_inner_products
from tests.llm.support import table


def make_vectors_df(spark, rows, element_type=pa.int64()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(element_type))
    return table(spark, vec_id=ids, vector=vectors, cell=ids, score=ids)


def brute_force(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = {
            (-sum(map(math.prod, zip(query, vector))), i)
            for i, vector in rows
            if i != query_id
        }
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(5)
    centroids = 500 * np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)])
    points = centroids[rng.integers(12, size=n_rows)] + rng.integers(
        -9, 10, size=(n_rows, 6)
    )
    return list(enumerate(points.tolist()))


def test_results_are_exact_with_ties_skew_and_small_tiles(spark):
    rows = generate_clustered_vectors(500) + [
        (i, [400, 300, 0, 0, 0, 0]) for i in range(500, 750)
    ]
    rows += [
        (750, [0] * 6),
        (755, []),
        (760, [3, -900]),
        (765, [10**8] * 7),
        rows[5],
        rows[6],
    ]
    queries = list({i: vector for i, vector in rows if i % 5 == 0}.items())
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 7, 512, 20, tile_rows=200
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(queries, rows, 7)


@pytest.fixture
def planned(monkeypatch):
    """Capture the groups and routes DataFrames planned by the next search."""
    original_routes, captured = voronoi._routes, []
    monkeypatch.setattr(
        voronoi,
        "_routes",
        lambda *args: captured.extend(original_routes(*args)) or captured,
    )
    return captured


def test_distant_cells_are_not_replicated(spark, planned):
    rows = generate_clustered_vectors(1200)
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 5
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows[::10], rows, 5)
    groups_df, routes_df = planned
    assert routes_df.count() < groups_df.select("group").distinct().count() * 16 / 4


def test_unclustered_vectors_are_replicated_per_group_not_per_cell(spark, planned):
    rows = list(
        enumerate(np.random.default_rng(6).integers(-9, 10, size=(300, 24)).tolist())
    )
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows, rows, 3)
    groups_df, routes_df = planned
    assert groups_df.count() == 16 and routes_df.count() <= 10 * 16


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [-2.0, 0.25]), (3, [0.5, 0.5])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, pa.float64())
    result_df = top_k_inner_products(vectors_df, vectors_df, 20)
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        valid_rows, valid_rows, 20
    )


@pytest.mark.parametrize("n_queries", [0, 1])
def test_returns_no_rows_when_either_input_is_empty(spark, n_queries):
    input_dfs = [
        make_vectors_df(spark, [(1, [1])] * n) for n in (n_queries, 1 - n_queries)
    ]
    result_df = top_k_inner_products(*input_dfs, 3)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert result_df.collect() == []
