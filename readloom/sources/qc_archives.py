"""Reader for existing FastQC result archives named ``RUN_MATE_fastqc.zip``."""

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    posexplode_outer,
    regexp_extract,
    split,
)
from pyspark.sql.types import StringType

from readloom.sources.files import read_whole_files

SUMMARY_MEMBER = "summary.txt"
UNREADABLE_LINE_NO = 0


def read_qc_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of FastQC archives as ``(file_name, run_id, mate, zip_bytes)``."""
    name_pattern = r"(?s)\A(.+)_([0-9])_fastqc\.zip\z"
    files = read_whole_files(spark, directory, "*_fastqc.zip").filter(
        col("file_name").rlike(name_pattern)
    )
    return files.select(
        "file_name",
        regexp_extract("file_name", name_pattern, 1).alias("run_id"),
        regexp_extract("file_name", name_pattern, 2).try_cast("int").alias("mate"),
        col("content").alias("zip_bytes"),
    )


def _read_summary_text(zip_bytes: bytes) -> str | None:
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            members = [
                path
                for path in archive.namelist()
                if path.rpartition("/")[2] == SUMMARY_MEMBER
            ]
            return archive.read(
                min(members, key=lambda path: (len(path), path))
            ).decode()
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many unrelated exception types, from both zipfile and the decompressors.
        return None


@arrow_udf(StringType())
def _extract_summaries(archives: pa.Array) -> pa.Array:
    return pa.array(
        [_read_summary_text(archive.as_py()) for archive in archives], pa.string()
    )


def parse_archive_verdicts(archives: DataFrame) -> DataFrame:
    """Return ``(run_id, mate, line_no, status, qc_module)`` for each result line in each archive's summary.

    An unreadable archive produces a single row with ``UNREADABLE_LINE_NO`` and a null status and module.
    """
    lines = posexplode_outer(split(_extract_summaries("zip_bytes"), r"\r?\n")).alias(
        "line_index", "line"
    )
    return (
        archives.select("run_id", "mate", lines)
        .filter(r"line IS NULL OR contains(line, '\t')")
        .selectExpr(
            "run_id",
            "mate",
            f"coalesce(line_index + 1L, {UNREADABLE_LINE_NO}) AS line_no",
            r"split_part(line, '\t', 1) AS status",
            r"split_part(line, '\t', 2) AS qc_module",
        )
    )
