"""Jobs that compute read depth and coverage by contig, window and gene."""

from pyspark.sql import DataFrame, SparkSession

from readloom.models.copy_number import call_copy_numbers
from readloom.operators import coverage, genes
from readloom.plans.genome import load_genome
from readloom.plans.inputs import RunIds, load_all_alignments
from readloom.sources.site import Site


def contig_coverage(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute depth and breadth of coverage per run and contig."""
    site = Site(spark, data_dir)
    genome = load_genome(site, out)
    segments = coverage.compute_run_depth_segments(
        load_all_alignments(site, out, runs), genome
    )
    return coverage.coverage_by_contig(segments, genome).drop("contig_id")


def depth_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute the depth histogram per run to show how much of the genome has sufficient coverage."""
    site = Site(spark, data_dir)
    genome = load_genome(site, out)
    return coverage.compute_depth_histogram(
        coverage.compute_run_depth_segments(
            load_all_alignments(site, out, runs), genome
        ),
        genome,
    )


def coverage_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Build each run's coverage track in 1000-base windows, normalised so that runs can be compared."""
    site = Site(spark, data_dir)
    genome = load_genome(site, out)
    return coverage.coverage_by_tile(
        coverage.compute_run_depth_segments(
            load_all_alignments(site, out, runs), genome
        ),
        genome,
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Find genomic intervals with no coverage in any run, and report their overlap with assembly gaps."""
    site = Site(spark, data_dir)
    return coverage.find_coverage_gaps(
        load_all_alignments(site, out, runs), load_genome(site, out)
    )


def gc_bias(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute each run's read density as a function of reference GC content."""
    site = Site(spark, data_dir)
    return coverage.compute_gc_bias(
        load_all_alignments(site, out, runs), load_genome(site, out)
    )


def fetch_gene_regions(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Return the alignment records that overlap each gene, across runs."""
    site = Site(spark, data_dir)
    return genes.join_alignments_to_genes(
        load_all_alignments(site, out, runs), site.table("gene_models")
    )


def gene_coverage(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute coverage per run and gene, used to detect gene loss and amplification."""
    site = Site(spark, data_dir)
    return genes.coverage_by_gene(
        load_all_alignments(site, out, runs),
        site.table("gene_models"),
        load_genome(site, out),
    )


def gene_depth_anomalies(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Detect gene losses and gains per run from read counts that deviate strongly from the cohort expectation."""
    site = Site(spark, data_dir)
    scored_genes = genes.score_depth_anomalies(
        load_all_alignments(site, out, runs),
        site.table("gene_models"),
        load_genome(site, out),
    )
    return scored_genes.drop("contig_records")


def gene_copy_number_model(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Call copy number per run and gene, with a confidence score, using cohort biases and flanking windows."""
    site = Site(spark, data_dir)
    return call_copy_numbers(
        load_all_alignments(site, out, runs),
        site.table("gene_models"),
        load_genome(site, out),
    )
