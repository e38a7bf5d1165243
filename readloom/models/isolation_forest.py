"""Isolation forest (Liu, Ting and Zhou 2008) for anomaly detection over all run metrics.

Random splits isolate an anomalous run in fewer steps than a run in a dense cluster, so the score assumes no
distribution and handles multimodal data. All trees are grown together on all runs, one level per pass: executors
return the size and bounding box of each node, and the driver samples the next splits from them. With no subsampling,
even the rarest anomaly is in the training data. Model size is bounded by the tree depth regardless of cohort size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, stddev_pop

from readloom.execution import checkpoint, ensure_min_partitions
from readloom.models.run_features import FEATURES
from readloom.operators.ordering import add_row_numbers

NUM_TREES = 100
TREE_DEPTH = 10

# Raw counts are strongly correlated with run size, so use rates and a single log-transformed total instead.
METRICS = {
    **{
        name: name
        for name in (
            *FEATURES,
            "idxstats_ref_with_mapped",
            "fastqc_pass",
            "fastqc_warn",
            "fastqc_fail",
        )
    },
    "total_reads": "log1p(total_reads)",
    "idxstats_total_mapped": "try_divide(idxstats_total_mapped, mapped_reads)",
}

_BOUNDING_BOX_SCHEMA = "slot long, size long, low array<double>, high array<double>"
_LEAF = -1


class _Forest:
    """Node sizes and splits per tree. Node 1 is the root, and points above node n's threshold go to node 2n + 1."""

    def __init__(self):
        shape = (NUM_TREES, 2 ** (TREE_DEPTH + 1))
        self.size = np.zeros(shape, np.int64)
        self.metric = np.full(shape, _LEAF, np.int8)
        self.cut = np.zeros(shape)

    def descend(self, tree: int, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each point's node id at every level of the tree. Points that reach a leaf stay there."""
        row_indices = np.arange(len(points))
        node_ids = np.ones(len(points), np.int64)
        yield node_ids
        while (is_internal := self.metric[tree, node_ids] != _LEAF).any():
            node_ids = np.where(
                is_internal,
                2 * node_ids
                + (
                    points[row_indices, self.metric[tree, node_ids]]
                    > self.cut[tree, node_ids]
                ),
                node_ids,
            )
            yield node_ids


def _to_matrix(metrics: pa.Array) -> np.ndarray:
    return metrics.flatten().to_numpy().reshape(-1, len(METRICS))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * len(METRICS), matrix.ravel()
    )


def _compute_bounding_boxes(
    forest: _Forest, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in (_to_matrix(batch["metrics"]) for batch in batches):
        for tree in range(NUM_TREES):
            *_, node_ids = forest.descend(tree, points)
            order = np.argsort(node_ids)[np.count_nonzero(node_ids < 2**depth) :]
            nodes, offsets, sizes = np.unique(
                node_ids[order], return_index=True, return_counts=True
            )
            low, high = (
                _to_list_array(ufunc.reduceat(points[order], offsets))
                for ufunc in (np.minimum, np.maximum)
            )
            yield pa.record_batch(
                {
                    "slot": nodes * NUM_TREES + tree,
                    "size": sizes,
                    "low": low,
                    "high": high,
                }
            )


def _fit_forest(points: DataFrame) -> _Forest:
    forest, rng = _Forest(), np.random.default_rng(0)
    stddev_row = points.select(
        *(stddev_pop(col("metrics")[i]) for i in range(len(METRICS)))
    ).first()
    stddevs = np.array([stddev or 1 for stddev in stddev_row])
    bound_aggs = [
        expr(
            f"array({', '.join(f'{agg_func}({name}[{i}])' for i in range(len(METRICS)))}) AS {name}"
        )
        for name, agg_func in (("low", "min"), ("high", "max"))
    ]
    for depth in range(TREE_DEPTH + 1):
        partial_boxes = points.select("metrics").mapInArrow(
            partial(_compute_bounding_boxes, forest, depth), _BOUNDING_BOX_SCHEMA
        )
        boxes = (
            partial_boxes.groupBy("slot")
            .agg(F.sum("size").alias("size"), *bound_aggs)
            .toArrow()
            .sort_by("slot")
        )
        nodes, trees = np.divmod(boxes["slot"].to_numpy(), NUM_TREES)
        low, high = (
            _to_matrix(boxes[name].combine_chunks()) for name in ("low", "high")
        )
        forest.size[trees, nodes] = boxes["size"].to_numpy()
        if depth == TREE_DEPTH or not (low < high).any():
            break
        # Weight metrics by their squared standardised range, so that an outlier in only one metric is isolated early.
        weights = np.square((high - low) / stddevs)
        split_metric = np.where(
            low < high, weights / rng.exponential(size=low.shape), -1
        ).argmax(axis=1)
        low, high = (
            bounds[np.arange(len(split_metric)), split_metric] for bounds in (low, high)
        )
        forest.metric[trees, nodes] = np.where(low < high, split_metric, _LEAF)
        fraction = rng.random(len(split_metric))
        forest.cut[trees, nodes] = (low * (1 - fraction) + high * fraction).clip(
            low, np.nextafter(high, low)
        )
    return forest


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected path length in a fully grown random tree, for each sample size in ``sizes``."""
    harmonic = np.log(sizes) + np.euler_gamma + 0.5 / sizes - 1 / 12 / sizes / sizes
    return np.where(sizes > 1, 2 * (harmonic - 1), 0)


def _score_points(forest: _Forest, points: np.ndarray) -> pa.Array:
    row_indices = np.arange(len(points))
    path_lengths = np.zeros(len(points))
    contributions = np.zeros(points.shape)
    for tree, sizes in enumerate(forest.size):
        path = list(forest.descend(tree, points))
        for parent, child in pairwise(path):
            contributions[row_indices, forest.metric[tree, parent]] += np.log(
                sizes[parent] / sizes[child]
            )
        path_lengths += np.floor(np.log2(path[-1])) + _average_path_length(
            sizes[path[-1]]
        )
    expected_length = NUM_TREES * _average_path_length(forest.size[0, 1])
    relative_lengths = (
        path_lengths / expected_length if expected_length else np.ones(len(points))
    )
    columns = [
        2**-relative_lengths,
        pa.array(list(METRICS)).take(contributions.argmax(axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, ["anomaly_score", "isolating_metric"])


def rank_anomalies(records: DataFrame) -> DataFrame:
    """Return ``(sample_id, anomaly_rank, anomaly_score, isolating_metric)``, ranking the most anomalous run first.

    Scores near 1 are anomalous, and scores up to about 0.5 are normal. The isolating metric is the one whose splits
    most reduce the node size along the run's paths. Missing metrics are imputed with a sentinel below all real values.
    """
    metrics_sql = ", ".join(
        f"if(abs(double({sql})) < double('inf'), {sql}, -1D)"
        for sql in METRICS.values()
    )
    points = checkpoint(
        records.selectExpr("sample_id", f"array({metrics_sql}) AS metrics")
    )
    forest = _fit_forest(points)

    @arrow_udf("anomaly_score double, isolating_metric string")
    def score(metrics: pa.Array) -> pa.Array:
        return _score_points(forest, _to_matrix(metrics))

    scored_df = checkpoint(
        ensure_min_partitions(points).select(
            "sample_id", inline(array(score("metrics")))
        )
    )
    ranked_df = add_row_numbers(
        scored_df.withColumn("normality", -col("anomaly_score")),
        [],
        ["normality", "sample_id"],
    )
    return ranked_df.selectExpr(
        "sample_id", "row_no AS anomaly_rank", "anomaly_score", "isolating_metric"
    )
