"""Raw read validation, mate pairing, and checks that a run can be mapped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    reverse,
    shiftright,
    upper,
    when,
    xxhash64,
)

from readloom.execution import broadcast_if_small
from readloom.functions.dna import reverse_complement
from readloom.functions.flags import NOT_PRIMARY, REVERSE, flag_filter_sql, mate_number
from readloom.operators.ordering import add_row_numbers
from readloom.operators.parcels import deduplicate_by_key

_MALFORMED_REASON_SQL = """
    CASE WHEN mate NOT IN (1, 2) THEN 'mate is neither 1 nor 2'
         WHEN seq IS NULL OR qual IS NULL THEN 'missing bases or qualities'
         WHEN length(seq) != length(qual) THEN 'bases and qualities differ in length'
         WHEN seq RLIKE '[^ACGTNacgtn]' THEN 'invalid base'
         WHEN qual RLIKE '[^!-~]' THEN 'invalid quality' END
"""
_ROW_COUNTS = (
    "count_if(mate = 1) AS mate_1_rows",
    "count_if(mate = 2) AS mate_2_rows",
    f"count({_MALFORMED_REASON_SQL}) AS malformed_rows",
)


def filter_valid_reads(reads: DataFrame) -> DataFrame:
    """Keep reads that have exactly one quality score per base."""
    return reads.filter("length(seq) = length(qual)")


def filter_valid_mates(reads: DataFrame) -> DataFrame:
    """Keep valid reads of mates 1 and 2, and upper-case their sequences."""
    mates = filter_valid_reads(reads).filter("mate IN (1, 2)")
    return mates.selectExpr("run_id", "read_name", "mate", "upper(seq) AS seq", "qual")


def deduplicate_read_sequences(reads: DataFrame) -> DataFrame:
    """Return ``(run_id, read_name, mate, seq)``, deduplicated in the same way as :func:`match_mates`.

    Shuffling packed batches avoids two sorts of the sequence data and halves its shuffle size. ``reads`` is read twice.
    """
    return deduplicate_by_key(
        filter_valid_mates(reads).drop("qual"), ["run_id", "read_name", "mate"]
    )


def match_mates(reads: DataFrame) -> DataFrame:
    """Pivot reads to one row per run and read name, with columns for both mates.

    Each mate is deduplicated to its minimum row by sequence, then quality, and ``extra_rows`` counts the rows
    dropped. ``status`` is 'paired', 'only_1' or 'only_2'. Using one aggregation rather than a join lets
    duplicates be combined before the shuffle.
    """
    mate_aggs = [
        expr(f"min(if(mate = {n}, struct(seq, qual), NULL)) AS mate_{n}")
        for n in (1, 2)
    ]
    return (
        filter_valid_mates(reads)
        .groupBy("run_id", "read_name")
        .agg(*mate_aggs, expr("count(*) AS used_rows"))
        .selectExpr(
            "run_id",
            "read_name",
            *(
                f"mate_{n}.{field} AS {field}_{n}"
                for n in (1, 2)
                for field in ("seq", "qual")
            ),
            "if(mate_2 IS NULL, 'only_1', if(mate_1 IS NULL, 'only_2', 'paired')) AS status",
            "used_rows - if(status = 'paired', 2, 1) AS extra_rows",
        )
    )


def get_complete_pairs(reads: DataFrame) -> DataFrame:
    """Return ``(run_id, read_name, seq_1, qual_1, seq_2, qual_2)`` for read names that have both mates."""
    return match_mates(reads).filter("status = 'paired'").drop("status", "extra_rows")


def find_malformed_reads(reads: DataFrame) -> DataFrame:
    """Return the reads that fail validation, each with the ``reason``."""
    return reads.withColumn("reason", expr(_MALFORMED_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def validate_runs(reads: DataFrame) -> DataFrame:
    """Count malformed, duplicate and orphan reads per run, with a ``status`` of 'ok', 'malformed' or 'single_end'."""
    counts_by_name = reads.groupBy(
        "run_id", "read_name", expr("if(mate IN (1, 2), NULL, mate) AS odd_mate")
    ).agg(expr("count(*) AS read_rows"), *map(expr, _ROW_COUNTS))
    distinct_mates_sql = (
        "int(mate_1_rows > 0) + int(mate_2_rows > 0) + int(odd_mate IS NOT NULL)"
    )
    counts_by_run = counts_by_name.groupBy("run_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("read_rows", "mate_1_rows", "mate_2_rows", "malformed_rows")
        ),
        expr(f"sum(read_rows - ({distinct_mates_sql})) AS repeated_rows"),
        expr("count_if((mate_1_rows > 0) != (mate_2_rows > 0)) AS orphans"),
    )
    status_sql = """
        CASE WHEN malformed_rows > 0 THEN 'malformed'
             WHEN least(mate_1_rows, mate_2_rows) = 0 THEN 'single_end' ELSE 'ok' END
    """
    return counts_by_run.withColumn("status", expr(status_sql))


def count_read_rows(reads: DataFrame) -> DataFrame:
    """Compute only the :func:`validate_runs` counts that determine run status, avoiding a shuffle on read name."""
    return reads.groupBy("run_id").agg(*map(expr, _ROW_COUNTS))


def derive_run_errors(row_counts: DataFrame) -> DataFrame:
    """Derive ``(run_id, error)`` from each run's row counts. ``error`` is null if the run can be mapped."""
    error_sql = """
        CASE WHEN malformed_rows > 0 THEN 'malformed reads: ' || malformed_rows
             WHEN least(mate_1_rows, mate_2_rows) = 0
                 THEN 'single-end run: no reads of mate ' || if(mate_1_rows = 0, 1, 2) END AS error
    """
    return row_counts.selectExpr("run_id", error_sql)


def restore_raw_reads(alignments: DataFrame) -> DataFrame:
    """Convert primary records back to raw reads, restoring reverse-strand records to their original orientation."""
    is_reverse = expr(flag_filter_sql(REVERSE))
    seq = upper("seq")
    return alignments.filter(flag_filter_sql(lacks=NOT_PRIMARY)).select(
        "run_id",
        "read_name",
        mate_number().alias("mate"),
        when(is_reverse, reverse_complement(seq)).otherwise(seq).alias("seq"),
        when(is_reverse, reverse("qual")).otherwise(col("qual")).alias("qual"),
    )


def sample_pairs(pairs: DataFrame, downsample_factor: int, seed: int) -> DataFrame:
    """Sample exactly ``1 / downsample_factor`` of each run's pairs, rounded up, taking the lowest read-name hashes.

    A 1024-bucket histogram of the hashes determines which buckets are included in full, so only the boundary
    bucket of each run has to be sorted. ``pairs`` is read twice.
    """
    hashed_pairs = pairs.withColumn("lot", xxhash64(lit(seed), "run_id", "read_name"))
    hashed_pairs = hashed_pairs.withColumn("bucket", shiftright("lot", 54))
    run_window = Window.partitionBy("run_id")
    sample_size = ceil(F.sum("count").over(run_window) / downsample_factor)
    remaining_quota = (
        sample_size - F.sum("count").over(run_window.orderBy("bucket")) + col("count")
    )
    buckets = (
        hashed_pairs.groupBy("run_id", "bucket")
        .count()
        .withColumn("open_places", remaining_quota)
    )
    candidates = hashed_pairs.join(
        broadcast_if_small(buckets.filter("open_places > 0")), ["run_id", "bucket"]
    )
    boundary_bucket = add_row_numbers(
        candidates.filter("open_places < count"), ["run_id"], ["lot", "read_name"]
    )
    boundary_bucket = boundary_bucket.filter("row_no <= open_places")
    return (
        candidates.filter("open_places >= count")
        .select(pairs.columns)
        .union(boundary_bucket.select(pairs.columns))
    )
