"""Per-base histograms over all reads, with map-side aggregation before the shuffle.

Equivalent to ``posexplode`` followed by ``groupBy``, without materializing a row per base.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.functions.letters import slice_batch

_MAX_DENSE_CELLS = 1 << 22


class BaseObservations(NamedTuple):
    """A measure's per-base output: the row index in the batch, position and value bins, and an optional weight."""

    row: np.ndarray
    base_pos: np.ndarray
    value: np.ndarray
    amount: np.ndarray | None = None


def group_rows(
    batch: pa.RecordBatch, keys: list[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the distinct ``keys`` of a batch and each row's group index into them."""
    encoded = [batch[key].dictionary_encode("encode") for key in keys]
    composite_keys = np.ravel_multi_index(
        [column.indices.to_numpy() for column in encoded],
        [len(column.dictionary) for column in encoded],
    )
    _, first_rows, group_indices = np.unique(
        composite_keys, return_index=True, return_inverse=True
    )
    return batch.select(keys).take(first_rows), group_indices


def _build_histogram(
    group_indices: np.ndarray, observations: BaseObservations
) -> dict[str, np.ndarray]:
    min_value = int(observations.value.min())
    coordinates = (group_indices, observations.base_pos, observations.value - min_value)
    shape = [int(axis.max()) + 1 for axis in coordinates]
    cells = np.ravel_multi_index(coordinates, shape)
    unique_cells = None
    if np.prod(shape) > _MAX_DENSE_CELLS:
        unique_cells, cells = np.unique(cells, return_inverse=True)
    counts = np.bincount(cells)
    nonzero_cells = np.flatnonzero(counts)
    totals = (
        np.zeros(len(nonzero_cells))
        if observations.amount is None
        else np.bincount(cells, observations.amount)[nonzero_cells]
    )
    group_indices, base_pos, value = np.unravel_index(
        nonzero_cells if unique_cells is None else unique_cells, shape
    )
    return {
        "group": group_indices,
        "base_pos": base_pos.astype(np.int32),
        "value": (value + min_value).astype(np.int32),
        "n": counts[nonzero_cells],
        "total": totals.astype(np.int64),
    }


def aggregate_base_metrics(
    df: DataFrame,
    keys: list[str],
    measures: Mapping[str, Callable[[pa.RecordBatch], BaseObservations]],
) -> DataFrame:
    """Count bases (``n``) and sum their amounts (``total``) by ``keys``, ``measure``, ``base_pos`` and ``value``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk for input_batch in batches for chunk in slice_batch(input_batch)
        ):
            groups, group_indices = group_rows(batch, keys)
            for name, measure_fn in measures.items():
                observations = measure_fn(batch)
                if len(observations.row):
                    histogram = _build_histogram(
                        group_indices[observations.row], observations
                    )
                    group_keys = groups.take(histogram.pop("group"))
                    columns = [
                        *group_keys.columns,
                        pa.repeat(name, len(group_keys)),
                        *histogram.values(),
                    ]
                    yield pa.record_batch(columns, [*keys, "measure", *histogram])

    schema = f"{df.select(*keys).schema.toDDL()}, measure string, base_pos int, value int, n long, total long"
    return (
        df.mapInArrow(pre_aggregate, schema)
        .groupBy(*keys, "measure", "base_pos", "value")
        .agg(expr("sum(n) AS n"), expr("sum(total) AS total"))
    )
