"""End-to-end jobs that detect variation from the reference genome: single-nucleotide variants and gene gain or loss."""

from pyspark.sql import DataFrame, SparkSession

from readloom.execution import (
    broadcast_staged_if_small,
    checkpoint,
    run_concurrently,
    stage,
)
from readloom.operators.genes import coverage_by_gene, score_depth_anomalies
from readloom.operators.pairs import find_duplicates, with_duplicate_flags
from readloom.operators.progress import first_source, only_runs
from readloom.operators.reads import count_read_rows, derive_run_errors
from readloom.operators.variants import count_alleles, aggregate_variant_sites
from readloom.plans.genome import PreparedGenome, load_genome
from readloom.plans.inputs import RunIds, load_all_alignments, load_completed_alignments
from readloom.plans.mapping import map_runs
from readloom.schemas import ALIGNMENT_SCHEMA, column_names
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site


def call_variant_sites(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Mark duplicates, then call variant sites, annotated with their supporting runs and overlapping genes.

    The sites and the allele counts of each run that covers them are written to ``variants`` in coordinate order.
    """
    site = Site(spark, data_dir)
    outputs = Outputs.at(spark, out)
    alignments = load_all_alignments(site, out, runs)
    duplicates, genome = run_concurrently(
        spark, lambda: find_duplicates(alignments), lambda: load_genome(site, out)
    )
    allele_counts = stage(
        count_alleles(with_duplicate_flags(alignments, duplicates), genome)
    )
    variant_sites = aggregate_variant_sites(
        allele_counts, site.table("gene_models"), genome
    )
    locus_keys = ["contig_id", "pos"]
    with outputs.snapshots("variants").replace() as folder:
        for name, df in (
            ("sites", variant_sites),
            ("run_counts", allele_counts.join(variant_sites, locus_keys, "left_semi")),
        ):
            with_contig_names = genome.contigs.drop("length").join(df, "contig_id")
            with_contig_names.orderBy(locus_keys).drop("contig_id").write.parquet(
                f"{folder}/{name}"
            )
    return spark.read.parquet(f"{folder}/sites")


def _store_all_runs(prepared: PreparedGenome) -> DataFrame:
    """Commit alignments for every mapped or mappable run, skipping runs that are already committed.

    Returns ``(run_id, sample_name, source)`` for all of these runs, including the skipped ones.
    """
    site, outputs = prepared.site, prepared.outputs
    completed = load_completed_alignments(site)
    mapped_runs = completed.runs.filter("error IS NULL").select("run_id")
    reads = site.table("raw_reads")
    read_checks = checkpoint(
        derive_run_errors(count_read_rows(reads)).join(
            mapped_runs, "run_id", "left_anti"
        )
    )
    outputs.log_failures(
        read_checks.union(
            completed.errors("error").join(read_checks, "run_id", "left_anti")
        )
    )
    mappable_runs = read_checks.filter("error IS NULL").select("run_id")
    runs = checkpoint(
        first_source(
            site.with_label(mapped_runs.union(mappable_runs)),
            alignments=mapped_runs,
            reads=mappable_runs,
        )
    )

    uncommitted_runs = checkpoint(outputs.alignments.without_committed(runs))
    if not (runs_to_map := uncommitted_runs.filter("source = 'reads'")).isEmpty():
        map_runs(only_runs(reads, runs_to_map), runs_to_map, prepared)
    if not (
        runs_to_reuse := uncommitted_runs.filter("source = 'alignments'")
    ).isEmpty():
        prepared.commit_alignments(completed.rows, runs_to_reuse)
    return runs


def gene_anomalies_from_reads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Map new runs into the alignment store, then detect gene gain and loss across new and previously mapped runs.

    Malformed and single-end runs are logged as failed. The run-by-gene table is written to ``gene_anomalies``.
    """
    site = Site(spark, data_dir)
    outputs = Outputs.at(spark, out)
    prepared = PreparedGenome(site, outputs)
    runs = _store_all_runs(prepared)
    records = outputs.alignments.records(runs).select(column_names(ALIGNMENT_SCHEMA))
    inputs = records, site.table("gene_models"), prepared.genome
    coverage, anomalies = run_concurrently(
        spark, lambda: coverage_by_gene(*inputs), lambda: score_depth_anomalies(*inputs)
    )
    gene_metrics = coverage.join(anomalies, ["gene_id", "run_id"]).join(
        broadcast_staged_if_small(runs), "run_id"
    )
    metric_columns = (
        "mean_depth",
        "breadth",
        "contig_records",
        "observed",
        "expected",
        "score",
        "verdict",
    )
    return outputs.snapshots("gene_anomalies").write(
        gene_metrics.select("gene_id", *runs.columns, *metric_columns)
    )
