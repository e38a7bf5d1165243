"""K-means clustering of runs by their standardised metrics.

A few outlier runs create many poor local optima, so k-means needs many restarts. All restarts share each pass over
the cohort: executors assign every run to a cluster for every restart and return one sum per restart and cluster.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, xxhash64

from readloom.functions.hashing import mix64
from readloom.models.run_features import FEATURES, RunSpace, double_literal_sql

NUM_RESTARTS = 40
MIN_ITERATIONS = 8
MAX_ITERATIONS = 100
# A restart has converged when an iteration reduces its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-6


class _IterationResult(NamedTuple):
    """Per-restart cluster sizes, cluster means, cost, and one point sampled in proportion to its squared distance."""

    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    drawn: np.ndarray


def _assign_batches(
    centres: np.ndarray, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.column_stack([batch[name].to_numpy() for name in FEATURES])
        rows = []
        for restart, restart_centres in enumerate(centres):
            sq_dists = ((points[:, None] - restart_centres) ** 2).sum(axis=2)
            membership = (
                sq_dists.argmin(axis=1) == np.arange(len(restart_centres))[:, None]
            )
            min_sq_dists = sq_dists.min(axis=1)
            # Weighted sampling: the argmax of weight / exponential variate picks a point in proportion to its weight.
            hashes = mix64(
                batch["lot"].to_numpy().view(np.uint64)
                + np.uint64(seed * NUM_RESTARTS + restart)
            )
            sample_keys = (min_sq_dists if seed else 1) / -np.log(
                ((hashes >> np.uint64(12)) + 0.5) / 2**52
            )
            sums = np.append(
                membership @ np.column_stack((np.ones(len(points)), points)),
                min_sq_dists.sum(),
            )
            rows.append(
                (restart, sums, sample_keys.max(), points[sample_keys.argmax()])
            )
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), ["restart", "sums", "race", "drawn"]
        )


def _run_iteration(
    points: DataFrame, centres: np.ndarray, seed: int
) -> _IterationResult:
    """Assign each run to its nearest centre for every restart. With seed 0, points are sampled uniformly."""
    num_sums = centres.shape[1] * (len(FEATURES) + 1) + 1
    schema = "restart long, sums array<double>, race double, drawn array<double>"
    elementwise_sum = expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(num_sums))})"
    )
    partial_sums = points.mapInArrow(partial(_assign_batches, centres, seed), schema)
    restart_rows = (
        partial_sums.groupBy("restart")
        .agg(elementwise_sum, max_by("drawn", "race"))
        .collect()
    )
    _, sums, sampled_points = map(np.array, zip(*sorted(restart_rows)))
    cluster_sums = sums[:, :-1].reshape(NUM_RESTARTS, centres.shape[1], -1)
    sizes = cluster_sums[:, :, 0]
    return _IterationResult(
        sizes,
        cluster_sums[:, :, 1:] / np.maximum(sizes, 1)[:, :, None],
        sums[:, -1],
        sampled_points[:, None],
    )


def _init_centres(points: DataFrame, k: int) -> np.ndarray | None:
    """Return k-means++ initial centres for every restart, or None if there are fewer than ``k`` distinct points."""
    centres = _run_iteration(
        points, np.zeros((NUM_RESTARTS, 1, len(FEATURES))), seed=0
    ).drawn
    for seed in range(1, k):
        result = _run_iteration(points, centres, seed)
        if not result.costs.all():
            return None
        centres = np.hstack((centres, result.drawn))
    return centres


def _squared_distances_sql(centres: np.ndarray) -> str:
    """Return a SQL expression for the array of squared distances from a point to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {double_literal_sql(x)}, 2)"
            for name, x in zip(FEATURES, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distance_exprs)})"


def cluster_runs(space: RunSpace, k: int) -> DataFrame:
    """Return ``(sample_id, cluster_no, squared_distance)``, or no rows if there are fewer than ``k`` distinct points."""
    points = space.points.select(xxhash64("sample_id").alias("lot"), *FEATURES)
    next_centres = _init_centres(points, k) if space.size else None
    if next_centres is None:
        return space.points.limit(0).selectExpr(
            "sample_id", "0 AS cluster_no", "0D AS squared_distance"
        )
    costs = np.full(NUM_RESTARTS, np.inf)
    for iteration in range(MAX_ITERATIONS):
        centres = next_centres
        result = _run_iteration(points, next_centres, seed=k + iteration)
        converged = (
            result.costs >= costs * (1 - CONVERGENCE_TOLERANCE)
        ) & result.sizes.all(axis=1)
        costs = result.costs
        # Restarts that reach the same optimum differ only by rounding error, so break ties by taking the first.
        best_restart = np.isclose(costs, costs.min(), rtol=1e-9).argmax()
        if converged.all() or (converged[best_restart] and iteration >= MIN_ITERATIONS):
            break
        next_centres = np.where(
            result.sizes[:, :, None] > 0, result.means, result.drawn
        )
    nearest_cluster = expr("int(array_position(distances, array_min(distances)) - 1)")
    return (
        space.points.withColumn(
            "distances", expr(_squared_distances_sql(centres[best_restart]))
        )
        .withColumn("cluster_no", nearest_cluster)
        .selectExpr(
            "sample_id",
            "cluster_no",
            f"{_squared_distances_sql(result.means[best_restart])}[cluster_no] AS squared_distance",
        )
    )
