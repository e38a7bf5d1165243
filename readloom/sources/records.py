"""Parsing of the per-run JSON records directory. A ``RUN.json`` file marks its run as finished."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, from_json

from readloom.schemas import RECORD_FIELDS

RECORD_SUFFIX = ".json"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Read string fields as variants, because a string column would coerce any JSON value to text.
_RECORD_SCHEMA = ", ".join(
    f"{name} {dtype.replace('string', 'variant')}"
    for name, dtype in RECORD_FIELDS.items()
)


def get_finished_runs(metric_files: DataFrame) -> DataFrame:
    """Extract the ``run_id`` from each ``RUN.json`` file name, without reading the file contents."""
    return metric_files.filter(f"endswith(file_name, '{RECORD_SUFFIX}')").selectExpr(
        f"left(file_name, length(file_name) - {len(RECORD_SUFFIX)}) AS run_id"
    )


def parse_records(metric_files: DataFrame) -> DataFrame:
    """Parse each JSON file into the record fields, setting ``rejection`` unless it contains exactly one record.

    Fields that are missing or have the wrong JSON type are null. Supports batch and streaming DataFrames.
    """
    # Spark's parser stops after the first value, so wrap the body in an array with a trailing digest.
    # The digest is only parsed as the second element if the body is exactly one complete object.
    wrapped_json = expr("""'[' || body || ',{"digest":' || xxhash64(body) || '}]'""")
    parsed = from_json(
        wrapped_json,
        f"array<struct<{_RECORD_SCHEMA}, digest bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    field_exprs = [
        (
            f"if(schema_of_variant(record.{name}) = 'STRING', string(record.{name}), NULL) AS {name}"
            if dtype == "string"
            else f"record.{name} AS {name}"
        )
        for name, dtype in RECORD_FIELDS.items()
    ]
    rejection_expr = """
        CASE WHEN digest IS DISTINCT FROM xxhash64(body) THEN 'not exactly one JSON object'
             WHEN sample_id IS NULL OR sample_id = '' THEN 'no sample_id' END AS rejection
    """
    # The explode blocks predicate pushdown, which would otherwise re-parse the body for downstream filters.
    return (
        metric_files.filter(f"endswith(file_name, '{RECORD_SUFFIX}')")
        .withColumn("objects", explode(array(parsed)))
        .selectExpr(
            "*", "get(objects, 0) AS record", "get(objects, 1).digest AS digest"
        )
        .selectExpr("file_name", "modified_at", "body", *field_exprs, rejection_expr)
    )


def accepted_records(metric_files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``modified_at`` and the fields of every valid record, including duplicates."""
    return (
        parse_records(metric_files)
        .filter("rejection IS NULL")
        .drop("body", "rejection")
    )


def published_records(metric_files: DataFrame) -> DataFrame:
    """Return the valid records whose file name matches their run ID, at most one per run."""
    file_name_matches_run = f"file_name = sample_id || '{RECORD_SUFFIX}'"
    return accepted_records(metric_files).filter(file_name_matches_run)
