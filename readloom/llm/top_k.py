"""Exact top-k maximum inner product search with pivot-table pruning (Mico, Oncina and Vidal 1994).

The distances from every vector to a set of pivots are precomputed. By the triangle inequality, the largest absolute
difference between two rows of that table is a lower bound on the vectors' distance. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, it also gives an upper bound on their inner product. Candidates are scored in
descending order of upper bound, until the next bound is below the k-th best score.

Single-pivot bounds are loose in high dimensions, so the table is also used for an n-simplex projection. Each row
determines a vector's projection onto the span of the pivots and its altitude above that span. The distance between
two such *apexes* is a lower bound on the true distance (Connor, Vadicamo and Rabitti 2017). The tightest bound is used.

Queries and candidates are paired in tiles of bounded size. Tiles are searched in waves that grow eightfold. Each wave
uses the k-th best scores so far as thresholds, so a query emits only a small multiple of k rows per wave.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from readloom.execution import create_empty_df, get_shuffle_partitions, stage

DEFAULT_K = 20
NUM_PIVOTS = 64
PIVOT_SAMPLE_SIZE = 1_024
CANDIDATES_PER_TILE = 8_192
QUERIES_PER_TILE = 1_024
_WAVE_GROWTH_FACTOR = 8
_QUERY_BATCH_SIZE = 64
# Drop directions with a singular value below this fraction of the largest: they would only amplify rounding error.
_DEGENERACY_TOLERANCE = 1e-2
_MIN_SCORE_SENTINEL = -(2**63)
# Bounds are relaxed by this relative tolerance, which exceeds the rounding error of the stored distances.
_ROUNDING_TOLERANCE = 1e-6
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component quantised to ``floor(scale * x)``, or null if not finite."""
    component_sql = (
        f"if(abs(double(x)) < double('inf'), floor({scale} * double(x)), NULL)"
    )
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_sql}) AS vector"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.filter(
        f"vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < {2**63}"
    )


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    values = list_array.flatten().to_numpy()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_pivots(vectors: DataFrame, num_pivots: int) -> pa.Array:
    """Select pivots by farthest-first traversal of ``PIVOT_SAMPLE_SIZE`` rows. They affect speed, never results."""
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(PIVOT_SAMPLE_SIZE)
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = _to_padded_matrix(sample).astype(float)
    pivot_indices = []
    min_dists = np.full(len(sample), np.inf)
    while len(pivot_indices) < min(num_pivots, len(sample)):
        pivot_indices.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
    return sample.take(pa.array(pivot_indices, pa.int64()))


def _pivot_distances(pivots: pa.Array) -> Column:
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, _to_padded_matrix(pivots).shape[1]).astype(
            float
        )
        dists = np.stack(
            [
                np.linalg.norm(points - pivot, axis=1)
                for pivot in _to_padded_matrix(pivots, points.shape[1])
            ],
            1,
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, dists.astype(np.float32).ravel())

    return arrow_udf(compute_distances, "array<float>")("vector")


def _project_to_simplex(
    dists: np.ndarray, pivots: np.ndarray, max_dist: float
) -> np.ndarray:
    """Convert rows of pivot distances, each at most ``max_dist``, to apex coordinates relative to the first pivot.

    Altitudes are inflated so that, even with rounding error, the inner product of two apexes is never below that
    of their vectors.
    """
    edges = pivots.astype(float) - pivots[0]
    basis, singular_values, _ = np.linalg.svd(edges, full_matrices=False)
    is_stable = singular_values > _DEGENERACY_TOLERANCE * singular_values.max(initial=0)
    sq_dists = np.square(dists, dtype=float)
    projections = (
        (sq_dists[:, :1] + np.square(edges).sum(axis=1) - sq_dists)
        / 2
        @ (basis[:, is_stable] / singular_values[is_stable])
    )
    max_error = (
        _ROUNDING_TOLERANCE
        * max_dist
        * (
            1
            + max_dist
            * np.sqrt(len(pivots))
            / singular_values[is_stable].min(initial=np.inf)
        )
    )
    sq_altitudes = np.maximum(
        sq_dists[:, 0] - np.square(projections).sum(axis=1), 0
    ) + 2 * max_error * (2 * max_dist + max_error)
    return np.column_stack((projections, np.sqrt(sq_altitudes)))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1) * (1 + _ROUNDING_TOLERANCE)


def _prune_candidates(
    queries: pa.Table, candidates: pa.Table, pivots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per query, the indices and upper bounds of the candidates whose simplex bound reaches its ``floor``."""
    query_dists = _to_padded_matrix(queries["distances"])
    cand_dists = _to_padded_matrix(candidates["distances"])
    query_sq_norms = _squared_norms(_to_padded_matrix(queries["vector"]))
    cand_sq_norms = _squared_norms(_to_padded_matrix(candidates["vector"]))
    max_dist = float(max(query_dists.max(), cand_dists.max()))
    min_scores = queries["floor"].to_numpy()
    # Two extra columns shift the origin back from the first pivot, so one matrix product gives the upper bounds.
    query_shift = (query_sq_norms - np.square(query_dists[:, 0], dtype=float)) / 2
    cand_shift = (cand_sq_norms - np.square(cand_dists[:, 0], dtype=float)) / 2
    left = np.column_stack(
        (
            _project_to_simplex(query_dists, pivots, max_dist),
            query_shift,
            np.ones(len(query_dists)),
        )
    )
    right = np.column_stack(
        (
            _project_to_simplex(cand_dists, pivots, max_dist),
            np.ones(len(cand_dists)),
            cand_shift,
        )
    )
    for start in range(0, len(query_dists), _QUERY_BATCH_SIZE):
        for query_idx, simplex_bounds in enumerate(
            left[start : start + _QUERY_BATCH_SIZE] @ right.T, start
        ):
            indices = np.flatnonzero(simplex_bounds >= min_scores[query_idx])
            min_dists = (
                np.abs(cand_dists.take(indices, axis=0) - query_dists[query_idx]).max(
                    axis=1
                )
                - _ROUNDING_TOLERANCE * max_dist
            )
            triangle_bounds = (
                query_sq_norms[query_idx]
                + cand_sq_norms[indices]
                - np.square(np.maximum(min_dists, 0), dtype=float)
            ) / 2
            yield indices, np.minimum(simplex_bounds[indices], triangle_bounds)


def _top_k_by_upper_bound(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    upper_bounds: np.ndarray,
    min_score: int,
    k: int,
) -> np.ndarray:
    """Return the ids and scores of the top k vectors that reach ``min_score``, scoring in batches of growing size."""
    pending = np.flatnonzero(upper_bounds >= min_score)
    pending = pending[np.argsort(-upper_bounds[pending])]
    top_k = np.empty((2, 0), np.int64)
    batch_size = 4 * k
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = 4 * batch_size
        scores = (vectors.take(batch, axis=0) @ query).astype(np.int64)
        if (is_hit := scores >= min_score).any():
            top_k = np.hstack((top_k, [ids[batch[is_hit]], scores[is_hit]]))
            top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
            if top_k.shape[1] == k:
                min_score = top_k[1, -1]
                pending = pending[upper_bounds[pending] >= min_score]
    return top_k


def _search_tile(
    k: int, pivots: np.ndarray, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        cand_vectors = _to_padded_matrix(
            candidates["vector"], _to_padded_matrix(queries["vector"]).shape[1]
        )
        query_vectors = _to_padded_matrix(queries["vector"], cand_vectors.shape[1])
        cand_ids = candidates["vec_id"].to_numpy()
        # Below this squared norm, every partial sum is an integer that the faster float32 represents exactly.
        if (
            max(_squared_norms(cand_vectors).max(), _squared_norms(query_vectors).max())
            < 2**24
        ):
            cand_vectors = cand_vectors.astype(np.float32)
            query_vectors = query_vectors.astype(np.float32)
        query_rows = zip(
            query_vectors, queries["vec_id"].to_pylist(), queries["floor"].to_pylist()
        )
        for (query, query_id, min_score), (indices, bounds) in zip(
            query_rows, _prune_candidates(queries, candidates, pivots)
        ):
            upper_bounds = np.full(len(cand_ids), -np.inf)
            upper_bounds[indices] = np.where(
                cand_ids[indices] == query_id, -np.inf, bounds
            )
            top_k = _top_k_by_upper_bound(
                query, cand_vectors, cand_ids, upper_bounds, min_score, k
            )
            hits.append(np.vstack((np.full(top_k.shape[1], query_id), top_k)))
    return pa.table(
        dict(
            zip(("query_id", "vec_id", "score"), np.ascontiguousarray(np.hstack(hits)))
        )
    )


def _explode_range(first: int, last: int) -> Column:
    return expr(f"explode(sequence({first}L, {last}L))")


def _group_by_tile(
    df: DataFrame, query_block: Column, cand_block: Column
) -> GroupedData:
    keys = ("query_block", "block")
    keyed_df = df.select("*", query_block.alias(keys[0]), cand_block.alias(keys[1]))
    return keyed_df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_K,
    pivots: int = NUM_PIVOTS,
    queries_per_tile: int = QUERIES_PER_TILE,
    candidates_per_tile: int = CANDIDATES_PER_TILE,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's k highest inner products.

    Both inputs must have ``(vec_id, vector)`` with integer components; other columns are ignored. Ties go to the
    smaller ``vec_id``, and a query never matches a candidate with the same id. A row is dropped if its id, its
    vector or any component is null, or if its squared norm overflows a bigint. Shorter vectors, including empty
    ones, are zero-padded. Duplicate candidates are ranked separately, and queries with the same id share one
    ranking. The result is empty if either input is empty.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be positive")
    top_k_df = create_empty_df(
        queries.sparkSession, "query_id long, rank int, vec_id long, score long"
    )
    pivot_vectors = _select_pivots(_filter_valid_vectors(candidates), pivots)
    if not len(pivot_vectors):
        return top_k_df
    query_df, cand_df = (
        stage(
            _filter_valid_vectors(df).withColumn(
                "distances", _pivot_distances(pivot_vectors)
            )
        )
        for df in (queries, candidates)
    )
    num_query_blocks = query_df.count() // queries_per_tile + 1
    num_cand_blocks = -(-cand_df.count() // candidates_per_tile)
    # Assign blocks by hashing each row's position in the staged files, so that duplicate rows cannot cause skew.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    query_df = query_df.withColumn("own", pmod(row_hash, num_query_blocks))
    cand_df = cand_df.withColumn("own", pmod(row_hash, num_cand_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    pivot_matrix = _to_padded_matrix(pivot_vectors)
    first_block = 0
    while first_block < num_cand_blocks:
        last_block = min(max(first_block * _WAVE_GROWTH_FACTOR, 1), num_cand_blocks) - 1
        min_scores_df = top_k_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        wave_query_df = query_df.join(min_scores_df, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(_MIN_SCORE_SENTINEL))
        )
        left = _group_by_tile(
            wave_query_df, col("own"), _explode_range(first_block, last_block)
        )
        right = _group_by_tile(
            cand_df.filter(col("own").between(first_block, last_block)),
            _explode_range(0, num_query_blocks - 1),
            col("own"),
        )
        hits_df = left.cogroup(right).applyInArrow(
            lambda query_table, cand_table: _search_tile(
                k, pivot_matrix, query_table, cand_table
            ),
            _HITS_SCHEMA,
        )
        ranked_df = hits_df.union(top_k_df.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = stage(ranked_df.filter(col("rank") <= k).select(top_k_df.columns))
        first_block = last_block + 1
    return top_k_df
