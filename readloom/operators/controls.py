"""Simulated read pairs of known origin, used as mapper input and as ground truth for evaluating its alignments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from readloom.functions.flags import (
    NOT_PRIMARY,
    REVERSE,
    UNMAPPED,
    flag_filter_sql,
    mate_number,
)
from readloom.operators.pairs import PAIR, five_prime

ORIGIN_TOLERANCE = 10


def prepare_control_reads(control_pairs: DataFrame) -> DataFrame:
    """Convert valid pairs to the mapper's input schema, using ``pair_id`` as the read name and dropping origins."""
    return control_pairs.filter(
        "length(seq_1) = length(qual_1) AND length(seq_2) = length(qual_2)"
    ).selectExpr(
        "run_id",
        "string(pair_id) AS read_name",
        "upper(seq_1) AS seq_1",
        "qual_1",
        "upper(seq_2) AS seq_2",
        "qual_2",
    )


def classify_control_alignments(
    records: DataFrame, control_pairs: DataFrame
) -> DataFrame:
    """Return each primary record's placement and a ``verdict`` from comparing it with the true origin.

    Reads simulated from the genome are 'correct', 'wrong' or 'missed'; all others are 'spurious' or 'rejected'.
    """
    stack_args = ", ".join(
        f"{n}, origin_contig_{n}, origin_pos_{n}, origin_strand_{n}" for n in (1, 2)
    )
    origins = control_pairs.selectExpr(
        "pair_id",
        "run_id",
        "string(pair_id) AS read_name",
        f"stack(2, {stack_args}) AS (mate, from_contig, at, on_strand)",
    )
    placement_columns = {
        "contig": col("contig"),
        "pos": col("pos"),
        "strand": expr(f"if({flag_filter_sql(REVERSE)}, '-', '+')"),
        "anchor": five_prime(),
    }
    primary_records = records.filter(flag_filter_sql(lacks=NOT_PRIMARY)).withColumns(
        {
            name: when(expr(flag_filter_sql(lacks=UNMAPPED)), value)
            for name, value in placement_columns.items()
        }
    )
    verdict_sql = f"""
        CASE WHEN from_contig IS NULL OR at IS NULL OR on_strand IS NULL THEN if(pos IS NULL, 'rejected', 'spurious')
             WHEN pos IS NULL THEN 'missed'
             WHEN contig = from_contig AND strand = on_strand
                  AND at BETWEEN anchor - {ORIGIN_TOLERANCE} AND anchor + {ORIGIN_TOLERANCE} THEN 'correct'
             ELSE 'wrong' END AS verdict
    """
    return (
        primary_records.withColumn("mate", mate_number())
        .join(origins, [*PAIR, "mate"])
        .selectExpr(
            "pair_id",
            "mate",
            "run_id",
            "contig",
            "pos",
            "strand",
            "cigar",
            "score",
            "mapq",
            verdict_sql,
        )
    )


def compute_mapq_error_rates(verdict_counts: DataFrame) -> DataFrame:
    """Compute the fraction of wrong or spurious alignments at or above each ``mapq`` threshold, per run."""
    cumulative_window = "OVER (PARTITION BY run_id ORDER BY mapq DESC)"
    return (
        verdict_counts.filter("verdict NOT IN ('missed', 'rejected')")
        .groupBy("run_id", "mapq")
        .agg(
            expr("sum(count) AS mapped"),
            expr("sum(if(verdict = 'correct', 0, count)) AS errors"),
        )
        .selectExpr(
            "run_id",
            "mapq",
            f"sum(errors) {cumulative_window} / sum(mapped) {cumulative_window} AS error_rate",
        )
    )
