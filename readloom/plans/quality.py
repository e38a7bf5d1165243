"""Read QC jobs: one for each of the eleven checks, and one that runs them all and reports verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from readloom.execution import run_concurrently
from readloom.operators import read_checks
from readloom.operators.read_tallies import ReadTallies, MaterializedReadCounts
from readloom.schemas import VERDICT_SCHEMA
from readloom.sinks.outputs import Outputs
from readloom.sources.qc_archives import parse_archive_verdicts
from readloom.sources.site import Site

QUALITY_STORE = "quality"


def load_stored_verdicts(outputs: Outputs) -> DataFrame:
    """Load the QC verdicts of all runs already checked under an output root."""
    return outputs.by_run(QUALITY_STORE).read("verdicts", VERDICT_SCHEMA)


def run_qc_checks(reads: DataFrame, outputs: Outputs) -> DataFrame:
    """Run all checks on runs without stored verdicts, write the profiles and verdicts, and return the new verdicts.

    A run is considered checked once it has verdicts for mate 1.
    """
    spark = outputs.spark
    store = outputs.by_run(QUALITY_STORE)
    read_counts = MaterializedReadCounts(store.without_committed(reads))
    with store.batch(read_counts.per_read("length").filter("mate = 1")) as folder:

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{name}")
            return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        def write_profile(check: read_checks.Check) -> DataFrame:
            return write_and_reload(check.profile.__name__, check.profile(read_counts))

        profiles = run_concurrently(
            spark,
            *(partial(write_profile, check) for check in read_checks.CHECKS.values()),
        )
        return write_and_reload(
            "verdicts",
            read_checks.get_worst_verdicts(dict(zip(read_checks.CHECKS, profiles))),
        )


def read_qc_verdicts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all eleven checks on both mates of each unchecked run, and return the verdicts for all runs."""
    outputs = Outputs.at(spark, out)
    existing_verdicts = load_stored_verdicts(outputs)
    return run_qc_checks(Site(spark, data_dir).table("raw_reads"), outputs).unionByName(
        existing_verdicts
    )


def _load_read_counts(spark: SparkSession, data_dir: str) -> ReadTallies:
    return ReadTallies(Site(spark, data_dir).table("raw_reads"))


def qc_basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read and base counts, read length range and GC content per run and mate."""
    return read_checks.basic_statistics(_load_read_counts(spark, data_dir))


def qc_base_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile base quality by read position."""
    return read_checks.base_quality(_load_read_counts(spark, data_dir))


def qc_tile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flow-cell tiles with lower quality than the other tiles at one or more read positions."""
    return read_checks.tile_quality(_load_read_counts(spark, data_dir))


def qc_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of per-read mean quality."""
    return read_checks.read_quality(_load_read_counts(spark, data_dir))


def qc_base_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base composition by read position, and flag imbalance between complementary bases."""
    return read_checks.base_content(_load_read_counts(spark, data_dir))


def qc_read_gc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-read GC content with a normal distribution to detect contamination."""
    return read_checks.read_gc(_load_read_counts(spark, data_dir))


def qc_base_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of uncalled (N) bases by read position to detect failed cycles."""
    return read_checks.base_n(_load_read_counts(spark, data_dir))


def qc_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read length histogram, and flag variable-length or empty reads."""
    return read_checks.length_distribution(_load_read_counts(spark, data_dir))


def qc_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of sequence duplication levels to detect over-amplified libraries."""
    return read_checks.duplication_levels(_load_read_counts(spark, data_dir))


def qc_overrepresented(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sequences that account for more than 0.1% of a run's reads, such as adapter dimers."""
    return read_checks.overrepresented(_load_read_counts(spark, data_dir))


def qc_adapter_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative proportion of reads containing each adapter by read position."""
    return read_checks.adapter_content(_load_read_counts(spark, data_dir))


def qc_module_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checks fail most often in the QC archives, and how often mate 2 is worse than mate 1."""
    return read_checks.compare_mate_verdicts(
        parse_archive_verdicts(Site(spark, data_dir).table("qc_archives"))
    )
