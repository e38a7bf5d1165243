"""Jobs that process the alignment records of mapped runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from readloom.execution import checkpoint, run_concurrently, ensure_min_partitions
from readloom.models.abundance import estimate_abundance
from readloom.models.run_fits import calibrate_qualities, fit_insert_mixtures
from readloom.operators import alignment_stats
from readloom.operators.alignment_checks import (
    count_pair_violations,
    count_record_violations,
)
from readloom.operators.mismatches import mismatches_by_cycle, mismatches_by_quality
from readloom.operators.pairs import find_duplicates, judge_pairs, with_duplicate_flags
from readloom.operators.run_records import RunStatistics
from readloom.operators.structure import cluster_discordant_pairs
from readloom.plans.genome import load_genome
from readloom.plans.inputs import RunIds, load_all_alignments
from readloom.sinks.commits import repartition_by_run, write_by_run
from readloom.sinks.outputs import Outputs
from readloom.sinks.reports import write_reports
from readloom.sources.reports import (
    parse_idxstats_reports,
    parse_flagstat_reports,
    read_report_files,
    parse_stats_reports,
)
from readloom.sources.site import Site


def flag_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Count QC-passed and QC-failed records per run and flagstat category."""
    stack_args = [
        f"'{name}', passed.{name}, failed.{name}"
        for name in alignment_stats.FLAG_CATEGORIES
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (category, passed, failed)"
    return alignment_stats.count_flag_categories(
        load_all_alignments(Site(spark, data_dir), out, runs)
    ).selectExpr("run_id", stack_expr)


def alignment_summary(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Summarise read lengths, base counts, mean quality, ambiguous mappings and pair orientations per run."""
    return alignment_stats.summarise_reads(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def insert_size_stats(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute the mean and spread of insert sizes per run, excluding upper-tail outliers."""
    return alignment_stats.insert_statistics(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def indel_spectrum(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Count insertions and deletions by run and length to detect slippage and divergence from the reference."""
    return alignment_stats.count_indels_by_length(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def indels_by_cycle(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Count indels by run and sequencing cycle. A peak indicates an instrument artifact, not biological variation."""
    return alignment_stats.count_indels_by_cycle(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def mapq_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute the MAPQ histogram per run, including how much data each filter threshold would retain."""
    return alignment_stats.compute_mapq_histogram(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def insert_size_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Count pairs by run, insert size and orientation to detect read-through and mate-pair libraries."""
    return alignment_stats.count_orientations_by_insert_size(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def audit_alignments(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Check stored alignments before they are reused, to find cut-off or doubled runs and those of another genome."""
    site = Site(spark, data_dir)
    alignments = load_all_alignments(site, out, runs)
    return count_record_violations(alignments, load_genome(site, out).contigs).union(
        count_pair_violations(alignments)
    )


def approx_insert_quantiles(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Estimate insert size percentiles per run and for the cohort to characterise the distribution tails."""
    return alignment_stats.estimate_insert_size_quantiles(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def insert_size_mixture(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each run's insert sizes to detect mixed libraries."""
    return fit_insert_mixtures(
        alignment_stats.compute_insert_size_histogram(
            load_all_alignments(Site(spark, data_dir), out, runs)
        )
    )


def contig_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Count mapped and unmapped records per run and contig, including empty contigs and unplaced reads."""
    site = Site(spark, data_dir)
    lazy_counts = alignment_stats.contig_tallies(load_all_alignments(site, out, runs))
    counts, genome = run_concurrently(
        spark, lambda: checkpoint(lazy_counts), lambda: load_genome(site, out)
    )
    contig_table = alignment_stats.build_contig_table(
        counts, counts.select("run_id").distinct(), genome.contigs
    )
    return contig_table.select("run_id", "contig", "length", "mapped", "unmapped")


def multimapped_contig_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Allocate multi-mapped reads to contigs by estimated abundance so that repeats do not bias the counts."""
    site = Site(spark, data_dir)
    return estimate_abundance(
        load_all_alignments(site, out, runs), load_genome(site, out).contigs
    )


def proper_pair_bounds(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Derive insert size bounds per run, and count proper pairs and inconsistent stored flags."""
    return judge_pairs(load_all_alignments(Site(spark, data_dir), out, runs))


def discordant_pair_clusters(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Cluster discordant pairs across runs to detect rearrangements or misassemblies."""
    return cluster_discordant_pairs(
        load_all_alignments(Site(spark, data_dir), out, runs)
    )


def mark_duplicate_pairs(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Find duplicate read pairs and write the alignments with corrected duplicate flags.

    Downstream jobs that use the same output root see these flags until the run is rewritten.
    """
    alignments = load_all_alignments(Site(spark, data_dir), out, runs)
    duplicates = find_duplicates(alignments)
    with Outputs.at(spark, out).marked_alignments.batch(alignments) as folder:
        write_by_run(
            repartition_by_run(with_duplicate_flags(alignments, duplicates)),
            f"{folder}/records",
        )
    return duplicates.drop("is_mismarked")


def mismatch_by_cycle(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Compute the empirical error rate per sequencing cycle by comparing mapped reads with the reference."""
    genome = load_genome(Site(spark, data_dir), out)
    return mismatches_by_cycle(
        ensure_min_partitions(load_all_alignments(Site(spark, data_dir), out, runs)),
        genome,
    )


def base_quality_calibration(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Calibrate each run's reported base quality scores against empirical error rates."""
    genome = load_genome(Site(spark, data_dir), out)
    return calibrate_qualities(
        mismatches_by_quality(
            ensure_min_partitions(
                load_all_alignments(Site(spark, data_dir), out, runs)
            ),
            genome,
        )
    )


def store_sorted_alignments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each run's alignments coordinate-sorted and tagged with its read group, then read them back."""
    site = Site(spark, data_dir)
    store = Outputs.at(spark, out).alignments
    alignments = site.table("alignments")
    runs, genome = run_concurrently(
        spark, lambda: checkpoint(site.runs_of(alignments)), lambda: load_genome(site)
    )
    store.write(alignments, runs, genome.contigs)
    return store.records_with_places(runs).select(
        "run_id",
        "place",
        "read_name",
        "flag",
        "contig",
        "contig_id",
        "pos",
        "read_group",
    )


def write_alignment_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write flagstat, stats and idxstats text reports per run, and return the metrics parsed back from them."""
    site = Site(spark, data_dir)
    folder = Outputs.at(spark, out).report_folder
    alignments = load_all_alignments(site, out)
    statistics, genome = run_concurrently(
        spark,
        lambda: RunStatistics.measure(
            alignments, alignments.select("run_id").distinct()
        ),
        lambda: load_genome(site, out),
    )
    write_reports(statistics, genome.contigs, folder)

    reports = read_report_files(spark, folder)
    contig_totals = (
        parse_idxstats_reports(reports)
        .groupBy("run_id")
        .agg(
            expr("count(*) AS contig_lines"),
            *(F.sum(c).alias(f"contig_{c}") for c in ("mapped", "unmapped")),
        )
    )
    return (
        parse_flagstat_reports(reports)
        .drop("failed")
        .join(statistics.figures, "run_id", "left_semi")
        .join(parse_stats_reports(reports), "run_id")
        .join(contig_totals, "run_id")
    )
