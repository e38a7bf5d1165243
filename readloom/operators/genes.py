"""Gene-level alignment analysis: overlapping records, coverage, and depth anomalies (losses and gains)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, get

from readloom.execution import checkpoint, stage
from readloom.functions.cigar import alignment_end, is_aligned, aligned_blocks
from readloom.operators.coverage import (
    filter_coverage_records,
    coverage_by_contig,
    compute_run_depth_segments,
)
from readloom.operators.genome import Genome
from readloom.operators.grids import report_grid
from readloom.operators.intervals import overlap_join

ANOMALY_SCORE_THRESHOLD = 3.5


def _filter_valid_genes(gene_models: DataFrame) -> DataFrame:
    genes = gene_models.filter("contig IS NOT NULL AND start_pos BETWEEN 1 AND end_pos")
    return genes.select("gene_id", "contig", "start_pos", "end_pos")


def clip_genes_to_contigs(gene_models: DataFrame, genome: Genome) -> DataFrame:
    """Return ``(gene_id, contig_id, start_pos, end_pos)`` for genes starting within a contig, clipped to its end."""
    return (
        _filter_valid_genes(gene_models)
        .join(genome.contigs, "contig")
        .filter("start_pos <= length")
        .selectExpr(
            "gene_id", "contig_id", "start_pos", "least(end_pos, length) AS end_pos"
        )
    )


def join_alignments_to_genes(
    alignments: DataFrame, gene_models: DataFrame
) -> DataFrame:
    """Join aligned records to the genes they overlap, returning one row per gene and record."""
    records = alignments.filter(is_aligned()).select(
        "run_id",
        "read_name",
        "flag",
        "contig",
        "pos",
        alignment_end().alias("record_end"),
    )
    return overlap_join(
        records, "pos", "record_end", _filter_valid_genes(gene_models), on="contig"
    ).selectExpr(
        "gene_id",
        "run_id",
        "read_name",
        "flag",
        "pos",
        "record_end",
        "least(record_end, end_pos) - greatest(pos, start_pos) + 1 AS overlap_bases",
    )


def coverage_by_gene(
    alignments: DataFrame, gene_models: DataFrame, genome: Genome
) -> DataFrame:
    """Compute each gene's breadth, mean depth and depth relative to its contig, for every run covering that contig."""
    genes = clip_genes_to_contigs(gene_models, genome)
    segments = stage(compute_run_depth_segments(alignments, genome))
    overlap_length = "(least(last, end_pos) - greatest(first, start_pos) + 1)"
    gene_coverage = (
        overlap_join(segments, "first", "last", genes, on="contig_id")
        .groupBy("gene_id", "run_id")
        .agg(
            expr(f"sum({overlap_length}) AS covered_bases"),
            expr(f"sum(depth * {overlap_length}) AS summed_depth"),
        )
    )
    contig_depths = coverage_by_contig(segments, genome).selectExpr(
        "run_id", "contig_id", "mean_depth AS contig_depth"
    )
    return (
        report_grid(contig_depths, genes, "gene_id", within="contig_id")
        .join(gene_coverage, ["gene_id", "run_id"], "left")
        .selectExpr(
            "gene_id",
            "run_id",
            "end_pos - start_pos + 1 AS gene_length",
            "coalesce(summed_depth, 0) / gene_length AS mean_depth",
            "coalesce(covered_bases, 0) / gene_length AS breadth",
            "mean_depth / contig_depth AS relative_depth",
        )
    )


def score_depth_anomalies(
    alignments: DataFrame, gene_models: DataFrame, genome: Genome
) -> DataFrame:
    """Compare the observed and expected number of records that start in each gene, per run.

    The expected count is the cohort total for the gene, scaled by the run's fraction of the contig's records.
    The ``score`` is the difference after the Anscombe transform, which stabilises counts to unit variance.
    """
    genes = clip_genes_to_contigs(gene_models, genome)
    records = filter_coverage_records(alignments, genome)
    covers_contig = get(aligned_blocks(), 0)["block_pos"] <= col("length")
    contig_counts = checkpoint(
        records.groupBy("run_id", "contig_id").agg(
            expr("count(*) AS own"), bool_or(covers_contig).alias("covers")
        )
    )
    gene_counts = checkpoint(
        overlap_join(
            records.select("run_id", "contig_id", "pos"),
            "pos",
            "pos",
            genes,
            on="contig_id",
        )
        .groupBy("gene_id", "run_id")
        .count()
    )
    cohort_totals = genes.join(
        contig_counts.groupBy("contig_id").agg(expr("sum(own) AS all_on_contig")),
        "contig_id",
    )
    cohort_totals = cohort_totals.join(
        gene_counts.groupBy("gene_id").agg(expr("sum(count) AS all_in_gene")),
        "gene_id",
        "left",
    )
    return (
        report_grid(
            contig_counts.filter("covers"), cohort_totals, "gene_id", within="contig_id"
        )
        .join(gene_counts, ["gene_id", "run_id"], "left")
        .selectExpr(
            "gene_id",
            "run_id",
            "own AS contig_records",
            "coalesce(count, 0) AS observed",
            "double(own) * coalesce(all_in_gene, 0) / all_on_contig AS expected",
            "round(2 * sqrt(observed + 0.375D) - 2 * sqrt(expected + 0.375D), 6) AS score",
            f"if(abs(score) > {ANOMALY_SCORE_THRESHOLD}, if(score < 0, 'loss', 'gain'), 'normal') AS verdict",
        )
    )
