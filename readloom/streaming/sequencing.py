"""Streaming jobs that monitor incoming reads and alignment records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.functions.dna import count_letters, count_quality_at_least, quality_sum
from readloom.operators.alignment_stats import qc_passed_count
from readloom.operators.reads import filter_valid_mates, filter_valid_reads
from readloom.operators.run_records import RECORD_COUNTS, with_rates
from readloom.schemas import RECORD_FIELDS
from readloom.streaming.monitor import SnapshotJob, AppendJob


def mapping_rates(alignments: DataFrame) -> DataFrame:
    """Compute each run's alignment counts and rates as they will appear in its JSON record."""
    counts = [
        qc_passed_count(category).alias(field)
        for field, category in RECORD_COUNTS.items()
    ]
    rates = with_rates(alignments.groupBy("run_id").agg(*counts))
    return rates.select(
        "run_id", *(field for field in RECORD_FIELDS if field in rates.columns)
    )


def read_yield(reads: DataFrame) -> DataFrame:
    """Compute yield and base quality per run and mate, to detect low-quality runs before mapping."""
    read_metrics = {
        "mean_quality": quality_sum("qual"),
        "q30_share": count_quality_at_least("qual", 30),
        "n_share": count_letters("seq", "Nn"),
    }
    return (
        filter_valid_reads(reads)
        .withColumns(read_metrics)
        .groupBy("run_id", "mate")
        .agg(
            expr("count(*) AS read_count"),
            expr("sum(length(seq)) AS bases"),
            *(
                expr(f"try_divide(sum({name}), sum(length(seq))) AS {name}")
                for name in read_metrics
            ),
        )
    )


def arrived_pairs(reads: DataFrame) -> DataFrame:
    """Emit each read pair exactly once when both mates have arrived, even with duplicate or late deliveries.

    This requires keeping every read in state, so the state is stored on disk.
    """
    mate_1_reads, mate_2_reads = (
        filter_valid_mates(reads)
        .filter(f"mate = {n}")
        .selectExpr(
            "run_id",
            "read_name",
            f"seq AS seq_{n}",
            f"qual AS qual_{n}",
            "xxhash64(seq, qual) AS digest",
        )
        .dropDuplicates(["run_id", "read_name", "digest"])
        .drop("digest")
        for n in (1, 2)
    )
    return mate_1_reads.join(mate_2_reads, ["run_id", "read_name"])


MAPPING_RATES = SnapshotJob("alignments", mapping_rates)
READ_QUALITY = SnapshotJob("raw_reads", read_yield)
PAIRED_MATES = AppendJob("raw_reads", arrived_pairs, has_large_state=True)
