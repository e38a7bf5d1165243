"""Read aggregations that feed the quality checks.

Each aggregates the valid reads into counts per run and mate. The checks use only those counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    instr,
    lit,
    struct,
    try_divide,
    upper,
)

from readloom.execution import checkpoint, run_concurrently, stage
from readloom.functions.dna import PHRED_OFFSET, count_letters, quality_sum
from readloom.functions.letters import CodePointArray, to_code_point_array
from readloom.functions.tallies import BaseObservations, aggregate_base_metrics
from readloom.operators.reads import filter_valid_reads

READ_FILE_KEYS = ("run_id", "mate")
PREFIX_LENGTH = 50

# The first twelve bases of the common sequencing adapters, and the two homopolymers typical of signal loss.
ADAPTERS = {
    "universal": "AGATCGGAAGAG",
    "small_rna_3": "TGGAATTCTCGG",
    "small_rna_5": "GATCGTCGGACT",
    "transposase": "CTGTCTCTTATA",
    "poly_a": "AAAAAAAAAAAA",
    "poly_g": "GGGGGGGGGGGG",
}

# In a read name with at least seven colon-separated fields, the fifth is the flow-cell tile.
_FLOWCELL_TILE_SQL = r"try_cast(regexp_extract(read_name, r'\A(?:[^:]*+:){4}([0-9]{1,9}):[^:]*+:', 1) AS int) AS tile"


def _places(code_points: CodePointArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        code_points.per_letter(np.arange(len(code_points.starts))),
        code_points.offsets() + 1,
    )


def _extract_qualities(batch: pa.RecordBatch) -> BaseObservations:
    qual = to_code_point_array(batch["qual"])
    return BaseObservations(*_places(qual), qual.codes.astype(np.int32) - PHRED_OFFSET)


def _extract_bases(batch: pa.RecordBatch) -> BaseObservations:
    seq = to_code_point_array(batch["seq"])
    return BaseObservations(*_places(seq), seq.codes.astype(np.int32))


def _extract_tile_qualities(batch: pa.RecordBatch) -> BaseObservations:
    valid_indices = np.flatnonzero(
        batch["tile"].is_valid().to_numpy(zero_copy_only=False)
    )
    valid_batch = batch.take(valid_indices)
    row_indices, base_pos, quality, _ = _extract_qualities(valid_batch)
    return BaseObservations(
        valid_indices[row_indices],
        base_pos,
        valid_batch["tile"].to_numpy()[row_indices],
        quality,
    )


# Maps each per-base metric to its kernel and the kernel's input columns.
_BASE_METRICS = {
    "quality": (_extract_qualities, ["qual"]),
    "letter": (_extract_bases, ["seq"]),
    "tile": (_extract_tile_qualities, ["qual", _FLOWCELL_TILE_SQL]),
}
_READ_METRICS = ("length", "called", "gc_percent", "mean_quality", *ADAPTERS)


def _read_metric_column(name: str) -> Column:
    """Build ``(measure, value, amount)`` for an upper-cased read. Percentages and means are null for empty reads."""
    length, amount = F.length("seq"), lit(0)
    match name:
        case "length":
            value = length
        case "called":
            value = lit(0)
            amount = count_letters("seq", "ACGT")
        case "gc_percent":
            amount = count_letters("seq", "GC")
            value = floor(try_divide(200.0 * amount + length, 2.0 * length))
        case "mean_quality":
            value = floor(try_divide(quality_sum("qual"), length))
        case _:
            value = instr("seq", ADAPTERS[name])
    return struct(
        lit(name).alias("measure"),
        value.cast("int").alias("value"),
        amount.alias("amount"),
    )


class ReadTallies:
    """Read counts aggregated on demand, so that a single check computes only the metrics it needs."""

    def __init__(self, reads: DataFrame):
        self._reads = filter_valid_reads(reads)

    def per_base(self, *metrics: str) -> DataFrame:
        """Return the base count ``n`` and ``total`` per ``measure``, ``base_pos`` and ``value``.

        ``value`` is the base's 'quality', the code point of its 'letter', or its read's 'tile'. For tiles,
        ``total`` is the sum of the quality scores.
        """
        input_cols = dict.fromkeys(
            column for name in metrics for column in _BASE_METRICS[name][1]
        )
        kernels = {name: _BASE_METRICS[name][0] for name in metrics}
        return aggregate_base_metrics(
            self._reads.selectExpr(*READ_FILE_KEYS, *input_cols),
            list(READ_FILE_KEYS),
            kernels,
        )

    def per_read(self, *metrics: str) -> DataFrame:
        """Return the read count ``n`` and ``total`` per ``measure`` and ``value``.

        ``value`` is the read's 'length', 'gc_percent' or 'mean_quality', or the first position of a named
        adapter (0 if absent). ``total`` counts G and C bases for 'gc_percent', and A, C, G and T for 'called'.
        """
        return (
            self._reads.withColumn("seq", upper("seq"))
            .select(*READ_FILE_KEYS, inline(array(*map(_read_metric_column, metrics))))
            .filter("value IS NOT NULL")
            .groupBy(*READ_FILE_KEYS, "measure", "value")
            .agg(expr("count(*) AS n"), expr("sum(amount) AS total"))
        )

    def sequences(self) -> DataFrame:
        """Count the ``copies`` of each distinct ``leading_bases`` prefix, which the checks use to detect duplicates.

        Only the prefix is compared because sequencing errors accumulate towards the 3' end and would mask duplicates.
        """
        prefix = expr(f"upper(left(seq, {PREFIX_LENGTH})) AS leading_bases")
        return (
            self._reads.filter("seq != ''")
            .groupBy(*READ_FILE_KEYS, prefix)
            .agg(expr("count(*) AS copies"))
        )


class MaterializedReadCounts(ReadTallies):
    """All counts materialized up front in three passes over the reads, for running every check."""

    def __init__(self, reads: DataFrame):
        super().__init__(reads)
        base_counts, read_counts = super().per_base(*_BASE_METRICS), super().per_read(
            *_READ_METRICS
        )
        sequence_counts = super().sequences()
        self._bases, self._whole_reads, self._sequences = run_concurrently(
            reads.sparkSession,
            lambda: checkpoint(base_counts),
            lambda: checkpoint(read_counts),
            lambda: stage(sequence_counts),
        )

    def per_base(self, *metrics: str) -> DataFrame:
        return self._bases.filter(col("measure").isin(*metrics))

    def per_read(self, *metrics: str) -> DataFrame:
        return self._whole_reads.filter(col("measure").isin(*metrics))

    def sequences(self) -> DataFrame:
        return self._sequences
