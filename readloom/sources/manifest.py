"""Parse the run manifest, a TSV file with variable-length rows whose fields are identified by position, not header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, get, lit, nullif, struct

from readloom.execution import broadcast_if_small
from readloom.functions.text import strip, split_tsv_line

# Zero-based field positions in the manifest.
RUN_FIELD = 0
STUDY_FIELD = 4
INSTRUMENT_FIELD = 14
SAMPLE_FIELD = 29

HEADER_MARKER = "Run"
UNKNOWN = "UNKNOWN"


def _extract_label(position: int) -> Column:
    return coalesce(nullif(strip(get("fields", position)), lit("")), lit(UNKNOWN))


def parse_manifest(lines: DataFrame, sample_field: int = SAMPLE_FIELD) -> DataFrame:
    """Parse each line that has a run ID into ``(line_no, run_id, sample_name, study, instrument, fields)``.

    Header lines are dropped wherever they appear. Missing or blank labels default to ``UNKNOWN``.
    """
    run_field = get("fields", RUN_FIELD)
    return (
        lines.select("line_no", split_tsv_line("line").alias("fields"))
        .filter(run_field != HEADER_MARKER)
        .select(
            "line_no",
            strip(run_field).alias("run_id"),
            _extract_label(sample_field).alias("sample_name"),
            _extract_label(STUDY_FIELD).alias("study"),
            _extract_label(INSTRUMENT_FIELD).alias("instrument"),
            "fields",
        )
        .filter("run_id != ''")
    )


def deduplicate_manifest(manifest: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``run_id``, keeping ``columns`` from each run's first occurrence."""
    first_row = F.min(
        struct("line_no", *(name for name in columns if name != "line_no"))
    ).alias("first")
    return (
        manifest.groupBy("run_id")
        .agg(first_row)
        .select("run_id", *(f"first.{name}" for name in columns))
    )


def flag_first_occurrences(manifest: DataFrame) -> DataFrame:
    """Add an ``is_first`` column that is true only for each run's first occurrence."""
    occurrences = manifest.groupBy("run_id").agg(
        expr("min(line_no) AS first"), expr("count(*) AS lines")
    )
    duplicate_runs = broadcast_if_small(occurrences.filter("lines > 1"))
    return manifest.join(duplicate_runs, "run_id", "left").selectExpr(
        *manifest.columns, "first IS NULL OR first = line_no AS is_first"
    )


def limit_manifest_rows(manifest: DataFrame, max_samples: int) -> DataFrame:
    """Return the first ``max_samples`` rows in file order, or all rows if ``max_samples`` is 0 or less."""
    return (
        manifest.orderBy("line_no").limit(max_samples) if max_samples > 0 else manifest
    )
