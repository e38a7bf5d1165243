"""Parsers for each mapped run's flagstat, stats and idxstats reports, named ``RUN.KIND.txt``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    posexplode,
    regexp_extract,
    split,
    substring_index,
)

from readloom.functions.text import (
    try_parse_decimal,
    try_parse_integer,
    strip,
    split_tsv_line,
)
from readloom.sources.files import read_text_files

FLAG_REPORT = "flagstat"
STATS_REPORT = "samtools_stats"
CONTIG_REPORT = "idxstats"

# Predicates that identify each metric's line in a flagstat report. The first matching predicate applies.
_FLAG_LINE_PREDICATES = {
    "total": "contains(line, ' in total')",
    "mapped": "contains(line, ' mapped (') AND NOT contains(line, 'mate mapped')",
    "properly_paired": "contains(line, ' properly paired (')",
    "singletons": "contains(line, ' singletons (')",
    "duplicate_reads": "contains(line, ' duplicates')",
}

# Labels of the summary (SN) lines to extract from a stats report.
_STATS_LABELS = {
    "average_length": "average length:",
    "insert_size_mean": "insert size average:",
    "insert_size_sd": "insert size standard deviation:",
}


def read_report_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of reports as ``(file_name, run_id, kind, body)``."""
    name_pattern = rf"(?s)\A(.*)\.({FLAG_REPORT}|{STATS_REPORT}|{CONTIG_REPORT})\.txt\z"
    files = read_text_files(spark, directory, "*.txt").filter(
        col("file_name").rlike(name_pattern)
    )
    run_id, kind = (
        regexp_extract("file_name", name_pattern, group) for group in (1, 2)
    )
    return files.select("file_name", run_id.alias("run_id"), kind.alias("kind"), "body")


def _explode_report_lines(reports: DataFrame, kind: str) -> DataFrame:
    lines = posexplode(split("body", r"\r\n|\r|\n")).alias("line_index", "line")
    return reports.filter(col("kind") == kind).select("file_name", "run_id", lines)


def parse_flagstat_reports(reports: DataFrame) -> DataFrame:
    """Return five QC-passed counts per flagstat report, or nulls with ``failed`` set if any is not numeric.

    The last matching line is used, so the primary-only lines in the newer format take precedence.
    """
    metric_cases = " ".join(
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in _FLAG_LINE_PREDICATES.items()
    )
    first_token = regexp_extract("line", r"(?U)\S+", 0)
    return (
        _explode_report_lines(reports, FLAG_REPORT)
        .withColumns(
            {
                "feeds": expr(f"CASE {metric_cases} END"),
                "value": try_parse_integer(first_token),
            }
        )
        .groupBy("file_name", "run_id")
        .agg(
            expr("bool_or(feeds IS NOT NULL AND value IS NULL) AS failed"),
            *(
                expr(f"max_by(value, if(feeds = '{name}', line_index, NULL)) AS {name}")
                for name in _FLAG_LINE_PREDICATES
            ),
        )
        .selectExpr(
            "run_id",
            *(
                f"if(failed, NULL, coalesce({name}, 0)) AS {name}"
                for name in _FLAG_LINE_PREDICATES
            ),
            "failed",
        )
    )


def parse_stats_reports(reports: DataFrame) -> DataFrame:
    """Return mean read length and insert size metrics per stats report, using the last numeric value of each."""
    last_value_exprs = [
        rf"max_by(value, if(value IS NOT NULL AND startswith(line, 'SN\t{label}\t'), line_index, NULL)) {name}"
        for name, label in _STATS_LABELS.items()
    ]
    return (
        _explode_report_lines(reports, STATS_REPORT)
        .withColumn(
            "value", try_parse_decimal(strip(substring_index("line", "\t", -1)))
        )
        .groupBy("file_name", "run_id")
        .agg(*map(expr, last_value_exprs))
        .drop("file_name")
    )


def parse_idxstats_reports(reports: DataFrame) -> DataFrame:
    """Return ``(run_id, line_no, contig, length, mapped, unmapped)`` for each valid idxstats line."""
    numeric_columns = [
        try_parse_integer(strip(get("fields", position))).alias(name)
        for position, name in enumerate(("length", "mapped", "unmapped"), start=1)
    ]
    return (
        _explode_report_lines(reports, CONTIG_REPORT)
        .withColumn("fields", split_tsv_line("line"))
        .filter("size(fields) >= 4")
        .select(
            "run_id",
            expr("line_index + 1L AS line_no"),
            expr("fields[0] AS contig"),
            *numeric_columns,
        )
        .filter("mapped IS NOT NULL")
    )
