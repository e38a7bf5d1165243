"""Standardised run feature vectors (seven metrics), with Mahalanobis distances and PCA.

Spark computes the moments; only the 7x7 covariance matrix is decomposed on the driver.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from readloom.execution import checkpoint
from readloom.operators.run_records import RECORD_RATES

FEATURES = (*RECORD_RATES, "average_read_length", "insert_size_mean", "insert_size_sd")
# The 99.9th percentile of the chi-squared distribution with seven degrees of freedom.
ANOMALY_DISTANCE_THRESHOLD = 24.32

_EPSILON = 1e-12


def double_literal_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)"


def _projection_sql(weights: Iterable[float]) -> str:
    return " + ".join(
        f"{double_literal_sql(weight)} * {name}"
        for weight, name in zip(weights, FEATURES)
    )


@dataclass(frozen=True)
class RunSpace:
    """Standardised run features. ``points`` holds ``sample_id`` and z-scores, which are 0 for constant features."""

    points: DataFrame
    size: int
    covariance: np.ndarray

    @classmethod
    def of(cls, records: DataFrame) -> "RunSpace":
        """Standardise the records whose features are all non-null and finite, with rates between 0 and 1."""
        validity_filters = [
            (
                f"{name} BETWEEN 0 AND 1"
                if name in RECORD_RATES
                else f"abs({name}) < double('inf')"
            )
            for name in FEATURES
        ]
        features = checkpoint(
            records.filter(" AND ".join(validity_filters)).select(
                "sample_id", *FEATURES
            )
        )
        upper_indices = np.triu_indices(len(FEATURES))
        moments = features.selectExpr(
            "count(*)",
            f"array({', '.join(f'coalesce(avg({name}), 0)' for name in FEATURES)})",
            f"array({', '.join(f'coalesce(min({name}) < max({name}), false)' for name in FEATURES)})",
            f"array({', '.join(f'coalesce(covar_samp({FEATURES[i]}, {FEATURES[j]}), 0)' for i, j in zip(*upper_indices))})",
        )
        run_count, means, has_variance, upper_covariances = moments.first()
        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
        scales = np.divide(
            1,
            np.sqrt(covariance.diagonal()),
            out=np.zeros(len(FEATURES)),
            where=has_variance,
        )
        z_score_exprs = [
            f"({name} - {double_literal_sql(mean)}) * {double_literal_sql(scale)} AS {name}"
            for name, mean, scale in zip(FEATURES, means, scales)
        ]
        return cls(
            features.selectExpr("sample_id", *z_score_exprs),
            run_count,
            covariance * np.outer(scales, scales),
        )

    def _points_if(self, min_runs: int) -> DataFrame:
        return self.points if self.size >= min_runs else self.points.limit(0)

    def mahalanobis_distances(self) -> DataFrame:
        """Compute each run's squared Mahalanobis distance from the mean, ignoring zero-variance directions."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        has_variance = eigenvalues > _EPSILON
        whitening_matrix = (
            eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
        ).T
        distance_sql = " + ".join(
            ["0D", *(f"pow({_projection_sql(axis)}, 2)" for axis in whitening_matrix)]
        )
        return self._points_if(2).selectExpr(
            "sample_id",
            f"{distance_sql} AS squared_distance",
            f"squared_distance > {ANOMALY_DISTANCE_THRESHOLD}D AS is_anomaly",
        )

    def principal_components(self) -> DataFrame:
        """Project each run onto the first two principal components and compute the squared ``residual``.

        Each component's sign is chosen so that its largest-magnitude loading is positive.
        """
        axes = np.linalg.eigh(self.covariance).eigenvectors.T[::-1]
        pc1_axis, pc2_axis = (
            axis * np.sign(axis[np.abs(axis).round(12).argmax()]) for axis in axes[:2]
        )
        squared_norm_sql = " + ".join(f"{name} * {name}" for name in FEATURES)
        return self._points_if(3).selectExpr(
            "sample_id",
            f"{_projection_sql(pc1_axis)} AS pc1",
            f"{_projection_sql(pc2_axis)} AS pc2",
            f"{squared_norm_sql} - pc1 * pc1 - pc2 * pc2 AS residual",
        )
