"""Readers for plain or gzipped FASTQ files named ``RUN_1.fastq`` and ``RUN_2.fastq``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from readloom.sources.line_groups import read_line_groups

FASTQ_NAME = r"(?s)\A(.+)_([12])\.fastq(?:\.gz)?\z"
_PARTS = ("header", "bases", "separator", "qualities")
# Shuffle records in contiguous chunks of this size, so that each task handles few runs and writes few files.
_RECORDS_TOGETHER = 1 << 18


def read_fastq(files: DataFrame) -> DataFrame:
    """Read the FASTQ files in a listing as one row per record, assembling records during the scan.

    Every four lines form a record regardless of their prefixes, because a quality line may begin with '@' or
    '+'. A malformed record has an ``error`` and keeps its raw ``lines`` instead of a name, bases and qualities.
    An empty or unreadable file produces one additional error row.
    """
    groups = read_line_groups(
        files.filter(col("file_name").rlike(FASTQ_NAME)), len(_PARTS)
    )
    lines = groups.withColumn(
        "lines",
        expr(r"split(left(text, length(text) - int(endswith(text, '\n'))), '\n')"),
    )
    field_exprs = (f"get(lines, {i}) AS {field}" for i, field in enumerate(_PARTS))
    return _validate_records(
        lines.selectExpr("file_name", "group_no AS record_no", "error", *field_exprs)
    )


def parse_fastq(lines: DataFrame) -> DataFrame:
    """Like :func:`read_fastq`, but parse a table of lines. Line numbers must start at 1 and have no gaps."""
    return _validate_records(
        lines.filter(col("file_name").rlike(FASTQ_NAME))
        .selectExpr(
            "*",
            "(line_no + 3) div 4 AS record_no",
            f"record_no div {_RECORDS_TOGETHER} AS stretch",
        )
        .repartition("file_name", "stretch")
        .groupBy("file_name", "stretch", "record_no")
        .agg(
            *(
                expr(f"max(if((line_no - 1) % 4 = {i}, line, NULL)) AS {field}")
                for i, field in enumerate(_PARTS)
            )
        )
        .withColumn("error", lit(None))
    )


def _validate_records(records: DataFrame) -> DataFrame:
    error_expr = """
        CASE WHEN error IS NOT NULL THEN error
             WHEN qualities IS NULL THEN 'truncated'
             WHEN NOT startswith(header, '@') THEN 'header'
             WHEN NOT startswith(separator, '+') THEN 'separator'
             WHEN length(bases) != length(qualities) THEN 'length' END
    """
    read_name_expr = (
        r"regexp_replace(regexp_extract(header, r'\A@([^ \t]*)', 1), r'/[12]\z', '')"
    )
    return records.withColumn("error", expr(error_expr)).selectExpr(
        f"regexp_extract(file_name, r'{FASTQ_NAME}', 1) AS run_id",
        f"try_cast(regexp_extract(file_name, r'{FASTQ_NAME}', 2) AS int) AS mate",
        "record_no",
        f"if(error IS NULL, {read_name_expr}, NULL) AS read_name",
        "if(error IS NULL, bases, NULL) AS seq",
        "if(error IS NULL, qualities, NULL) AS qual",
        "error",
        f"if(error IS NULL, NULL, array_compact(array({', '.join(_PARTS)}))) AS lines",
    )
