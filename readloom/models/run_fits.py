"""Per-run model fitting. Spark aggregates each run into a bounded-size histogram, which a single task then fits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readloom.operators.alignment_stats import INSERT_SIZE_CAP

MIXTURE_ITERATIONS = 100
MIXTURE_MIN_PAIRS = 50
MAX_QUALITY = 60

_MIXTURE_COLUMNS = ("weight_1", "mean_1", "sd_1", "mean_2", "sd_2", "log_likelihood")


def _pool_adjacent_violators(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("reported_quality")
    pools = []
    for errors, total in zip(
        rows["mismatches"].to_pylist(), rows["compared"].to_pylist()
    ):
        width = 1
        while pools and pools[-1][0] * total < errors * pools[-1][1]:
            errors, total, width = (
                curr + prev for curr, prev in zip((errors, total, width), pools.pop())
            )
        pools.append((errors, total, width))
    return rows.append_column(
        "error_rate",
        [[errors / total for errors, total, width in pools for _ in range(width)]],
    )


def calibrate_qualities(mismatches: DataFrame) -> DataFrame:
    """Add a per-run isotonic ``error_rate`` (non-increasing in reported quality) and its Phred score."""
    phred_sql = f"if(error_rate = 0, {MAX_QUALITY}, least(0 - 10 * log10(error_rate), {MAX_QUALITY}))"
    return (
        mismatches.groupBy("run_id")
        .applyInArrow(
            _pool_adjacent_violators, f"{mismatches.schema.toDDL()}, error_rate double"
        )
        .selectExpr("*", f"{phred_sql} AS calibrated_quality")
    )


def _log_densities(
    sizes: np.ndarray, weights: np.ndarray, means: np.ndarray, sds: np.ndarray
) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return (
            np.log(weights / (sds * np.sqrt(2 * np.pi)))
            - ((sizes[:, None] - means) / sds) ** 2 / 2
        )


def _fit_mixture(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("size")
    sizes = rows["size"].to_numpy().astype(float)
    counts = rows["count"].to_numpy()
    pair_count = counts.sum()
    weights = np.full(2, 0.5)
    means = sizes[np.searchsorted(4 * np.cumsum(counts), [pair_count, 3 * pair_count])]
    sds = np.full(2, np.sqrt(np.cov(sizes, fweights=counts, ddof=0)))
    for _ in range(MIXTURE_ITERATIONS):
        log_joint = _log_densities(sizes, weights, means, sds)
        soft_counts = counts[:, None] * np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        component_counts = np.maximum(soft_counts.sum(axis=0), np.finfo(float).tiny)
        weights = component_counts / pair_count
        means = sizes @ soft_counts / component_counts
        sds = np.maximum(
            np.sqrt(
                (soft_counts * (sizes[:, None] - means) ** 2).sum(axis=0)
                / component_counts
            ),
            1,
        )
    log_likelihood = (
        counts
        @ np.logaddexp.reduce(_log_densities(sizes, weights, means, sds), axis=1)
        / pair_count
    )
    result_row = (
        rows["run_id"][0],
        pair_count,
        weights[0],
        means[0],
        sds[0],
        means[1],
        sds[1],
        log_likelihood,
    )
    return pa.table(
        [[value] for value in result_row], ["run_id", "pairs", *_MIXTURE_COLUMNS]
    )


def fit_insert_mixtures(histogram: DataFrame) -> DataFrame:
    """Fit a two-component Gaussian mixture to each run's insert sizes below the cap, by expectation-maximisation."""
    has_enough_data = f"sum(count) OVER (PARTITION BY run_id) >= {MIXTURE_MIN_PAIRS} AND count(*) OVER (PARTITION BY run_id) > 1"
    schema = ", ".join(
        ["run_id string, pairs long", *(f"{name} double" for name in _MIXTURE_COLUMNS)]
    )
    return (
        histogram.filter(f"size < {INSERT_SIZE_CAP}")
        .selectExpr("run_id", "size", "count", f"{has_enough_data} AS has_enough")
        .filter("has_enough")
        .groupBy("run_id")
        .applyInArrow(_fit_mixture, schema)
    )
