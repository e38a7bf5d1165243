"""Test pivot-based top-k inner product search against a brute-force scan of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from readloom.llm.top_k import (
    _top_k_by_upper_bound,
    _prune_candidates,
    quantise,
    top_k_inner_products,
)
from tests.llm.corpus import row_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def assert_matches_brute_force(spark, rows, k, **options):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector, *(vector or ()))
    ]
    expected = []
    for query_id in {vec_id for vec_id, _ in valid_rows if vec_id % 10 == 0}:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for row_id, query in valid_rows
            if row_id == query_id
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "1 AS distances", "1 AS own"
    )
    assert row_multiset(
        top_k_inner_products(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("width, reach", [(2, 3), (3, 10**8), (24, 40)])
def test_matches_brute_force_across_tiles_and_rounds(spark, width, reach):
    rng = random.Random(width)
    vectors = [[rng.randint(-reach, reach) for _ in range(width)] for _ in range(600)]
    rows = [
        (n - 100, vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    assert_matches_brute_force(
        spark, rows, 5, pivots=6, queries_per_tile=25, candidates_per_tile=60
    )


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    rows = [
        (0, [1, 2]),
        (0, [-3, 1]),
        (10, []),
        (20, None),
        (30, [1, None]),
        (None, [9, 9]),
        (1, [5]),
        (1, [5]),
    ]
    assert_matches_brute_force(spark, [*rows, (2, [0, 0, 7]), (40, [0, 0, -1])], 20)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1])], [(1, [1]), (2, [2])], [(0, []), (1, [])]]
)
def test_empty_queries_candidates_or_vectors(spark, rows):
    assert_matches_brute_force(spark, rows, 3)


def test_scoring_stops_when_upper_bounds_fall_below_kth_score():
    scores = np.arange(1_000)
    # Candidates that early termination should skip would rank first if they were scored.
    vectors = np.where(scores < 900, 10**6, scores)[:, None]
    top_k = _top_k_by_upper_bound(
        np.array([1]), vectors, scores, scores + 20.0, -(2**63), 3
    )
    assert top_k.tolist() == [[999, 998, 997]] * 2


def build_pivot_table(
    vectors: np.ndarray, pivots: np.ndarray, score_thresholds: np.ndarray
) -> pa.Table:
    distances = np.linalg.norm(vectors[:, None].astype(float) - pivots, axis=2).astype(
        np.float32
    )
    return pa.table(
        {
            "vector": list(vectors),
            "distances": list(distances),
            "floor": score_thresholds,
        }
    )


@pytest.mark.parametrize(
    "shape",
    ["uniform", "far_from_the_origin", "flat", "crowded_pivots", "equal_pivots"],
)
@pytest.mark.parametrize("width, reach", [(1, 2), (3, 10**8), (20, 5), (64, 1_000)])
def test_upper_bounds_are_never_below_exact_scores(shape, width, reach):
    vectors = np.random.default_rng(width).integers(-reach, reach + 1, (200, width))
    if shape == "far_from_the_origin":
        vectors += 10**8
    elif shape == "flat":
        vectors[:, 1:] //= 90
    elif shape == "crowded_pivots":
        vectors[:24] %= 2
    elif shape == "equal_pivots":
        vectors[:24] = vectors[0]
    table = build_pivot_table(vectors, vectors[:24], np.full(200, -(2**63)))
    for query, (candidates, upper_bounds) in zip(
        vectors, _prune_candidates(table, table, vectors[:24]), strict=True
    ):
        assert len(candidates) == 200 and (upper_bounds >= vectors @ query).all()


def test_prunes_most_random_high_dimensional_candidates():
    vectors = np.floor(np.random.default_rng(0).normal(0, 8, (2_000, 64))).astype(
        np.int64
    )
    table = build_pivot_table(
        vectors, vectors[:48], np.sort(vectors @ vectors.T)[:, -2]
    )
    assert np.mean(
        [
            len(candidates)
            for candidates, _ in _prune_candidates(table, table, vectors[:48])
        ]
    ) < 0.15 * len(vectors)


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [
        (1, [0.5, -0.001, 0.0]),
        (2, [float("nan"), float("-inf"), None]),
        (3, None),
    ]
    quantised_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert dict(quantised_df.collect()) == {1: [32, -1, 0], 2: [None] * 3, 3: None}


def test_excludes_vectors_whose_scores_would_overflow(spark):
    rows = [(0, [1.0]), (1, [3e38]), (2, [2.0])]
    vectors_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert sorted(top_k_inner_products(vectors_df, vectors_df).collect()) == [
        (0, 1, 2, 8192),
        (2, 1, 0, 8192),
    ]
