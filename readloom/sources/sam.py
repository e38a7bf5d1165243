"""Reader for plain or gzipped SAM text files named ``RUN.sam``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from readloom.functions.text import split_tsv_line
from readloom.sources.line_groups import read_line_groups

SAM_NAME = r"(?s)\A(.+)\.sam(?:\.gz)?\z"
_MANDATORY_FIELDS = 11
# Field position and column type of each numeric SAM field.
_NUMBERS = {
    "flag": (1, "int"),
    "pos": (3, "bigint"),
    "mapq": (4, "int"),
    "mate_pos": (7, "bigint"),
    "tlen": (8, "bigint"),
}


def read_sam(files: DataFrame) -> DataFrame:
    """Read the SAM files in a file listing and parse them as :func:`parse_sam` does.

    An empty file, an unreadable file or an unterminated final line produces an additional row with an error.
    """
    lines = read_line_groups(files.filter(col("file_name").rlike(SAM_NAME)), 1)
    error_expr = (
        r"coalesce(error, if(endswith(text, '\n'), NULL, 'cut-off line')) AS error"
    )
    line_expr = r"substring_index(text, '\n', 1) AS line"
    return _parse_sam_lines(
        lines.selectExpr("file_name", "group_no AS line_no", line_expr, error_expr)
    )


def parse_sam(lines: DataFrame) -> DataFrame:
    """Parse the SAM records in ``lines`` into the alignments schema, one row per record.

    The SAM placeholders '*' and 0 become null. Malformed records have an ``error`` and keep their raw ``line``.
    """
    return _parse_sam_lines(lines.withColumn("error", lit(None)))


def _parse_sam_lines(lines: DataFrame) -> DataFrame:
    numeric_exprs = [
        rf"try_cast(regexp_extract(get(fields, {position}), r'\A-?[0-9]+\z', 0) AS {dtype}) AS {name}"
        for name, (position, dtype) in _NUMBERS.items()
    ]
    numeric_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is not a valid integer'" for name in _NUMBERS
    )
    error_expr = f"nvl(error, CASE WHEN size(fields) < {_MANDATORY_FIELDS} THEN 'too few fields' {numeric_checks} END)"
    return (
        lines.filter(
            f"file_name RLIKE r'{SAM_NAME}' AND (error IS NOT NULL OR left(line, 1) NOT IN ('', '@'))"
        )
        .withColumn("fields", split_tsv_line("line"))
        .selectExpr(
            "*",
            *numeric_exprs,
            f"slice(fields, {_MANDATORY_FIELDS + 1}, size(fields)) AS tags",
        )
        .withColumn("error", expr(error_expr))
        .selectExpr(
            f"regexp_extract(file_name, r'{SAM_NAME}', 1) AS run_id",
            "line_no",
            "get(fields, 0) AS read_name",
            "flag",
            "nullif(get(fields, 2), '*') AS contig",
            "nullif(pos, 0) AS pos",
            "mapq",
            "nullif(get(fields, 5), '*') AS cigar",
            "nullif(get(fields, if(get(fields, 6) = '=', 2, 6)), '*') AS mate_contig",
            "nullif(mate_pos, 0) AS mate_pos",
            "tlen",
            "nullif(get(fields, 9), '*') AS seq",
            "nullif(get(fields, 10), '*') AS qual",
            "tags",
            "substring(get(filter(tags, tag -> startswith(tag, 'RG:Z:')), 0), 6) AS read_group",
            "error",
            "if(error IS NULL, NULL, line) AS line",
        )
    )
