"""Streaming jobs that monitor incoming per-run JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readloom.schemas import RECORD_FIELDS
from readloom.sources.records import parse_records, published_records
from readloom.streaming.monitor import SnapshotJob, AppendJob

LATENESS_THRESHOLD_SECONDS = 3600


def sorted_records(metric_files: DataFrame) -> DataFrame:
    """Route valid records to the 'summary' partition and rejected files, with their body, to 'quarantine'.

    Both ``part`` partitions are written in a single commit.
    """
    return parse_records(metric_files).selectExpr(
        "file_name",
        *RECORD_FIELDS,
        "rejection",
        "if(rejection IS NULL, NULL, body) AS body",
        "if(rejection IS NULL, 'summary', 'quarantine') AS part",
    )


def completions_by_day(metric_files: DataFrame) -> DataFrame:
    """Count finished runs and their reads per UTC day, using event time rather than arrival time."""
    delay_expr = "unix_micros(modified_at) / 1e6 - timestamp"
    return (
        published_records(metric_files)
        .filter("timestamp IS NOT NULL")
        .groupBy(
            expr(
                "date_from_unix_date(try_cast(floor(timestamp / 86400) AS int)) AS finished_on"
            )
        )
        .agg(
            expr("count(*) AS runs"),
            expr("coalesce(sum(total_reads), 0) AS total_reads"),
            expr("coalesce(sum(mapped_reads), 0) AS mapped_reads"),
            expr(f"count_if({delay_expr} > {LATENESS_THRESHOLD_SECONDS}) AS late_runs"),
        )
    )


METRICS_SUMMARY = AppendJob("metric_files", sorted_records, partition_by=("part",))
DAILY_COMPLETIONS = SnapshotJob("metric_files", completions_by_day)


def read_metrics_summary(spark: SparkSession, out: str) -> DataFrame:
    """Read the accepted records that ``METRICS_SUMMARY`` has appended so far."""
    return (
        METRICS_SUMMARY.read(spark, out)
        .filter("part = 'summary'")
        .select("file_name", *RECORD_FIELDS)
    )
