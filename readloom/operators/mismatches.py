"""Per-base mismatch metrics for mapped reads against the reference genome."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readloom.functions.cigar import cigar_length
from readloom.functions.dna import PHRED_OFFSET
from readloom.functions.flags import (
    REVERSE,
    SUPPLEMENTARY,
    flag_filter_sql,
    mate_number,
)
from readloom.functions.letters import INVALID_BASE, to_code_point_array
from readloom.functions.tallies import BaseObservations, aggregate_base_metrics
from readloom.operators.coverage import filter_coverage_records, explode_aligned_blocks
from readloom.operators.genome import Genome, join_reference_slices
from readloom.operators.reads import filter_valid_reads


def join_reads_to_reference(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Join aligned ``bases`` and ``qualities`` of coverage-filtered primary records to their reference ``piece``."""
    records = filter_coverage_records(
        alignments.filter(flag_filter_sql(lacks=SUPPLEMENTARY)), genome
    )
    annotated_records = records.withColumns(
        {"mate": mate_number(), "read_length": cigar_length("MIS=X")}
    )
    blocks = explode_aligned_blocks(
        annotated_records.filter("read_length = length(seq)")
    )
    return join_reference_slices(blocks, genome, "block_pos", "block_end").selectExpr(
        "run_id",
        "mate",
        "contig_id",
        "piece_pos",
        "piece",
        "int(read_pos + piece_pos - block_pos) AS first_base",
        "substring(seq, first_base, length(piece)) AS bases",
        "substring(qual, first_base, length(piece)) AS qualities",
        f"if({flag_filter_sql(REVERSE)}, -1, 1) AS direction",
        "if(direction = 1, first_base, read_length + 1 - first_base) AS first_cycle",
    )


def _compare_bases(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of bases valid in both read and reference, plus their row indices, offsets and mismatch flags."""
    code_points = to_code_point_array(batch["bases"])
    read_bases = code_points.base_numbers()
    ref_bases = to_code_point_array(batch["piece"]).base_numbers()
    is_valid = np.maximum(read_bases, ref_bases) < INVALID_BASE
    row_indices = code_points.per_letter(np.arange(len(batch)))
    return (
        is_valid,
        row_indices[is_valid],
        code_points.offsets()[is_valid],
        (read_bases != ref_bases)[is_valid],
    )


def _extract_cycle_mismatches(batch: pa.RecordBatch) -> BaseObservations:
    _, row_indices, offsets, is_mismatch = _compare_bases(batch)
    cycles = (
        batch["first_cycle"].to_numpy()[row_indices]
        + batch["direction"].to_numpy()[row_indices] * offsets
    )
    return BaseObservations(
        row_indices, cycles, np.zeros_like(row_indices), is_mismatch
    )


def _extract_quality_mismatches(batch: pa.RecordBatch) -> BaseObservations:
    is_valid, row_indices, _, is_mismatch = _compare_bases(batch)
    qualities = (
        to_code_point_array(batch["qualities"]).codes[is_valid].astype(np.int32)
        - PHRED_OFFSET
    )
    return BaseObservations(
        row_indices, np.zeros_like(row_indices), qualities, is_mismatch
    )


def mismatches_by_cycle(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Count ``compared`` bases and ``mismatches`` per run, mate and sequencing cycle."""
    aligned_slices = join_reads_to_reference(alignments, genome).drop(
        "contig_id", "piece_pos", "first_base", "qualities"
    )
    return aggregate_base_metrics(
        aligned_slices, ["run_id", "mate"], {"cycle": _extract_cycle_mismatches}
    ).selectExpr(
        "run_id",
        "mate",
        "base_pos",
        "n AS compared",
        "total AS mismatches",
        "total / n AS mismatch_rate",
    )


def mismatches_by_quality(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Count ``compared`` bases and ``mismatches`` per run and ``reported_quality``."""
    aligned_slices = join_reads_to_reference(
        filter_valid_reads(alignments), genome
    ).select("run_id", "bases", "piece", "qualities")
    return aggregate_base_metrics(
        aligned_slices, ["run_id"], {"quality": _extract_quality_mismatches}
    ).selectExpr(
        "run_id", "value AS reported_quality", "n AS compared", "total AS mismatches"
    )
