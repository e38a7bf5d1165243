"""Export alignments as coordinate-sorted SAM, which downstream tools can read or convert to BAM or CRAM."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, stack

from readloom.functions.cigar import alignment_end
from readloom.operators.grids import report_grid
from readloom.sinks.alignments import CONTIG_ORDER, READ_GROUP_LINE
from readloom.sinks.files import write_ordered_parts

_MAX_CONTIG_LENGTH = 2**31 - 1
_RECORD_LINE = r"""
    concat_ws('\t', read_name, flag, coalesce(contig, '*'), coalesce(pos, 0), mapq, coalesce(cigar, '*'),
              if(mate_contig = contig, '=', coalesce(mate_contig, '*')), coalesce(mate_pos, 0), tlen,
              coalesce(seq, '*'), coalesce(qual, '*'), 'RG:Z:' || run_id)
"""

# SAM has no escaping: a leading '@' marks a header, '=' means the same contig, and tabs and newlines are delimiters.
IS_VALID_SAM_RECORD = r"""(
    concat_ws('', read_name, contig, cigar, mate_contig, seq, qual, run_id) NOT RLIKE r'\A@|[\t\n]'
    AND mate_contig IS DISTINCT FROM '=' AND run_id != ''
)"""


def _build_sq_header_lines(
    records: DataFrame, runs: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Build each run's ``@SQ`` lines from the non-empty reference contigs and any unknown contigs in its records.

    An unknown contig has no reference length, so the highest position the run's records reach on it is used instead.
    """
    known_contigs = contigs.filter("length > 0")
    stacked_positions = stack(
        lit(2), "contig", greatest(alignment_end(), "pos"), "mate_contig", "mate_pos"
    )
    contig_positions = records.select("run_id", stacked_positions.alias("contig", "at"))
    unknown_contigs = (
        contig_positions.filter("contig != '*'")
        .groupBy("run_id", "contig")
        .agg(expr(f"least(greatest(max(at), 1), {_MAX_CONTIG_LENGTH}) AS length"))
        .join(known_contigs, "contig", "left_anti")
        .withColumn("note", lit("DS:not in the genome; the length is a lower bound"))
    )
    header_contigs = report_grid(
        runs.select("run_id"), known_contigs, "contig_id"
    ).unionByName(unknown_contigs, allowMissingColumns=True)
    return header_contigs.withColumn(
        "line", expr(r"concat_ws('\t', '@SQ', 'SN:' || contig, 'LN:' || length, note)")
    )


def write_sam(
    records: DataFrame, runs: DataFrame, contigs: DataFrame, folder: str
) -> None:
    """Write a ``RUN.sam`` file with header and records for each ``(run_id, sample_name)`` in ``runs``."""
    # Use the source partition ID as the last sort key to avoid skew from large numbers of unplaced records.
    body = records.selectExpr(
        "run_id",
        "contig",
        "pos",
        "spark_partition_id() AS source",
        f"{_RECORD_LINE} AS line",
    )
    sections = [
        runs.selectExpr("run_id", r"'@HD\tVN:1.6\tSO:coordinate' AS line"),
        _build_sq_header_lines(records, runs, contigs),
        runs.selectExpr("run_id", f"{READ_GROUP_LINE} AS line"),
        body.join(contigs.filter("length > 0"), "contig", "left"),
    ]
    numbered_sections = (
        df.withColumn("section", lit(i)) for i, df in enumerate(sections)
    )
    lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered_sections
    )
    sort_key = expr(
        f"struct(section, {', '.join(CONTIG_ORDER)}, pos IS NULL, pos, source)"
    )
    file_name = expr("run_id || '.sam'")
    write_ordered_parts(
        lines.withColumn("place", sort_key),
        folder,
        file_name,
        col("line"),
        ["run_id", "place"],
    )
