"""Jobs that validate, pair and profile raw reads before mapping."""

from pyspark.sql import DataFrame, SparkSession

from readloom.execution import (
    checkpoint,
    run_concurrently,
    ensure_min_partitions,
    stage,
)
from readloom.operators.reads import (
    get_complete_pairs,
    sample_pairs,
    find_malformed_reads,
    match_mates,
    derive_run_errors,
    validate_runs,
)
from readloom.operators.run_content import (
    find_frequent_kmers,
    estimate_genome_fraction,
    kmer_histogram,
    estimate_library_complexity,
    find_similar_runs,
)
from readloom.operators.trimming import trim_pairs
from readloom.plans.genome import load_indexed_genome
from readloom.sinks.commits import repartition_by_run, write_by_run
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site


def _load_raw_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Site(spark, data_dir).table("raw_reads")


def validate_run_reads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate that each run has usable paired reads. Log invalid runs as failed and quarantine malformed rows."""
    reads = _load_raw_reads(spark, data_dir)
    outputs = Outputs.at(spark, out)
    validation_results, _ = run_concurrently(
        spark,
        lambda: checkpoint(validate_runs(reads)),
        lambda: outputs.quarantine("reads", find_malformed_reads(reads)),
    )
    outputs.log_failures(derive_run_errors(validation_results))
    return validation_results


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mates by read name within each run, and report orphan and duplicate reads."""
    return match_mates(_load_raw_reads(spark, data_dir))


def downsample_read_pairs(
    spark: SparkSession, data_dir: str, factor: int = 10, seed: int = 42
) -> DataFrame:
    """Deterministically downsample each run's pairs by ``factor`` for trial mapping, keeping mates together."""
    return sample_pairs(
        stage(get_complete_pairs(_load_raw_reads(spark, data_dir))), factor, seed
    )


def trim_read_pairs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Trim adapters and low-quality tails, write the usable pairs by run, and quarantine the rest.

    The current ``trimmed`` snapshot can be passed as ``data_dir`` to the QC and mapping jobs.
    """
    outputs = Outputs.at(spark, out)
    reads = Site(spark, data_dir).table("raw_reads")
    mate_matches = stage(match_mates(reads).drop("extra_rows"))
    trimmed_pairs = stage(trim_pairs(mate_matches.filter("status = 'paired'")))
    stack_expr = "stack(2, 1, seq_1, qual_1, 2, seq_2, qual_2) AS (mate, seq, qual)"
    valid_reads = trimmed_pairs.filter("status = 'kept'").selectExpr(
        "run_id", "read_name", stack_expr
    )
    unusable_reads = reads.filter(
        "(length(seq) = length(qual) AND mate IN (1, 2)) IS NOT TRUE"
    )
    with outputs.snapshots("trimmed").replace() as folder:
        run_concurrently(
            spark,
            lambda: write_by_run(
                repartition_by_run(valid_reads), f"{folder}/raw_reads.parquet"
            ),
            lambda: outputs.quarantine(
                "short_pairs", trimmed_pairs.filter("status = 'short'")
            ),
            lambda: outputs.quarantine(
                "orphans", mate_matches.filter("status != 'paired'")
            ),
            lambda: outputs.quarantine("unusable_reads", unusable_reads),
        )
    return trimmed_pairs


def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19-mer multiplicity histogram per run, which reflects sequencing errors, repeats and depth."""
    return kmer_histogram(ensure_min_partitions(_load_raw_reads(spark, data_dir)))


def approx_library_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct read and 19-mer counts per run to assess whether deeper sequencing is worthwhile."""
    return estimate_library_complexity(
        ensure_min_partitions(_load_raw_reads(spark, data_dir))
    )


def approx_frequent_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's most frequent 19-mers, which can indicate adapters, satellite repeats and contaminants."""
    return find_frequent_kmers(ensure_min_partitions(_load_raw_reads(spark, data_dir)))


def approx_resubmitted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate runs, such as the same reads submitted under two accessions."""
    return find_similar_runs(_load_raw_reads(spark, data_dir))


def approx_mapping_screen(
    spark: SparkSession,
    data_dir: str,
    sample_size: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Estimate the fraction of each run that comes from the reference to detect contamination before mapping."""
    _, index = load_indexed_genome(Site(spark, data_dir), out)
    return estimate_genome_fraction(
        _load_raw_reads(spark, data_dir), index, sample_size
    )
