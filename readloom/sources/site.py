"""Access to a site's data directory, where each input is either a Parquet table or the equivalent raw files."""

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, regexp_extract

from readloom.execution import create_empty_df
from readloom.operators.ordering import block_id_sql, add_running_totals
from readloom.paths import exists, get_file_metadata, qualify_path
from readloom.schemas import TABLE_SCHEMAS, column_names
from readloom.sources.fastq import FASTQ_NAME, parse_fastq, read_fastq
from readloom.sources.files import file_name, list_files, read_lines, read_text_files
from readloom.sources.manifest import (
    SAMPLE_FIELD,
    UNKNOWN,
    deduplicate_manifest,
    parse_manifest,
)
from readloom.sources.qc_archives import read_qc_archives
from readloom.sources.reports import read_report_files
from readloom.sources.run_files import RunInput
from readloom.sources.sam import SAM_NAME, parse_sam, read_sam

# Raw file locations within a data directory. Jobs write reports and records to the same paths under their output.
MANIFEST_FILE = "SraRunTable.tsv"
GENOME_FILE = "genome.fa"
WORK_FOLDER = "work"
ALIGNMENT_FOLDER = "cram"
DELIVERY_FOLDER = "delivered"
REPORT_FOLDER = "logs"
QC_ARCHIVE_FOLDER = "fastqc"
RECORD_FOLDER = "metrics/samples"


@dataclass(frozen=True)
class Site:
    """Loader for the inputs under ``folder``. An explicit manifest or genome path overrides the site's default.

    With ``deliveries_only``, reads and alignments are loaded only from the delivered files.
    """

    spark: SparkSession
    folder: str
    manifest_path: str | None = None
    genome_path: str | None = None
    sample_field: int = SAMPLE_FIELD
    deliveries_only: bool = False

    def table(self, name: str) -> DataFrame:
        """Load a table in ``schemas.TABLE_SCHEMAS`` from ``NAME.parquet``, falling back to the raw files."""
        override_path = {
            "manifest_lines": self.manifest_path,
            "genome_lines": self.genome_path,
        }.get(name)
        if not override_path and self.has_parquet(name):
            df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                self._path(f"{name}.parquet")
            )
        else:
            df = (
                read_lines(self.spark, override_path)
                if override_path
                else self._from_files(name)
            )
        return df.select(*column_names(TABLE_SCHEMAS[name]))

    def has_parquet(self, name: str) -> bool:
        """Return whether the input is available as a Parquet table."""
        if self.deliveries_only and name in (
            "raw_reads",
            "alignments",
            "archive_spots",
        ):
            return False
        return exists(self.spark, self._path(f"{name}.parquet"))

    def reads(self, runs: DataFrame | None = None) -> RunInput:
        """Load the reads of all runs. If ``runs`` is given, FASTQ files of other runs are not opened."""
        if self.has_parquet("raw_reads"):
            raw_reads = self.table("raw_reads")
            return RunInput.of_table(raw_reads.select("run_id").distinct(), raw_reads)
        return RunInput.of_files(
            self.run_files(FASTQ_NAME, runs),
            self.fastq_records,
            TABLE_SCHEMAS["raw_reads"],
        )

    def sam_records(self, runs: DataFrame | None = None) -> RunInput:
        """Load alignments from SAM files. If ``runs`` is given, files of other runs are not opened."""
        return RunInput.of_files(
            self.run_files(SAM_NAME, runs), self.sam_lines, TABLE_SCHEMAS["alignments"]
        )

    def run_files(self, pattern: str, runs: DataFrame | None = None) -> DataFrame:
        """List ``(run_id, file_name, uri, size_bytes)`` for matching file names. Capture group 1 is the run ID."""
        files = self._data_files.withColumn(
            "run_id", regexp_extract("file_name", pattern, 1)
        ).filter("run_id != ''")
        return files if runs is None else files.join(runs, "run_id", "left_semi")

    def fastq_records(self, files: DataFrame) -> DataFrame:
        """Return both valid and malformed FASTQ records for a subset of :meth:`run_files`."""
        if not self._reads_line_table():
            return read_fastq(files)
        # Renumber the lines, since the table's line numbers only define the order and may have gaps.
        lines = self.table("delivered_lines").join(files, "file_name", "left_semi")
        renumbered = add_running_totals(
            lines,
            ["file_name"],
            block_id_sql("line_no"),
            ["line_no"],
            sums={"place": "1"},
        )
        return parse_fastq(
            renumbered.selectExpr("file_name", "place AS line_no", "line")
        )

    def sam_lines(self, files: DataFrame) -> DataFrame:
        """Return both valid and malformed SAM records for a subset of :meth:`run_files`."""
        if not self._reads_line_table():
            return read_sam(files)
        return parse_sam(
            self.table("delivered_lines").join(files, "file_name", "left_semi")
        )

    def has_genome(self) -> bool:
        """Return whether a genome path is set or the data directory contains a genome."""
        return (
            bool(self.genome_path)
            or self.has_parquet("genome_lines")
            or exists(self.spark, self._path(GENOME_FILE))
        )

    def genome_name(self) -> str:
        """Return a genome identifier that changes whenever any of its files is moved or rewritten."""
        default_source = (
            "genome_lines.parquet" if self.has_parquet("genome_lines") else GENOME_FILE
        )
        path = qualify_path(self.spark, self.genome_path or self._path(default_source))
        digest = hashlib.sha256(
            f"{path} {get_file_metadata(self.spark, path)}".encode()
        ).hexdigest()
        return re.sub(
            r"\W", "-", f"{digest[:12]} {path.rpartition('/')[2]}", flags=re.ASCII
        )

    def manifest(self) -> DataFrame:
        """Parse the run manifest. A missing manifest raises ``FileNotFoundError`` unless ``deliveries_only`` is set."""
        has_site_manifest = self.has_parquet("manifest_lines") or exists(
            self.spark, self._path(MANIFEST_FILE)
        )
        if self.deliveries_only and not has_site_manifest and not self.manifest_path:
            return parse_manifest(
                create_empty_df(self.spark, TABLE_SCHEMAS["manifest_lines"])
            )
        return parse_manifest(self.table("manifest_lines"), self.sample_field)

    def with_label(self, df: DataFrame, label: str = "sample_name") -> DataFrame:
        """Add the ``label`` column from each run's first manifest entry. Unmatched runs get ``UNKNOWN``."""
        return df.join(
            deduplicate_manifest(self.manifest(), label), "run_id", "left"
        ).fillna({label: UNKNOWN})

    def runs_of(self, df: DataFrame) -> DataFrame:
        """Return ``(run_id, sample_name)`` for each distinct run in ``df``."""
        return self.with_label(df.select("run_id").distinct())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _reads_line_table(self) -> bool:
        return self.deliveries_only and self.has_parquet("delivered_lines")

    @cached_property
    def _data_files(self) -> DataFrame:
        """Candidate read and alignment files, deduplicated to the latest copy of each, whether plain or gzipped."""
        if self._reads_line_table():
            return (
                self.table("delivered_lines")
                .selectExpr("file_name", "file_name AS uri")
                .distinct()
            )
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(self.folder)
        subdirs = (
            [DELIVERY_FOLDER]
            if self.deliveries_only
            else [WORK_FOLDER, ALIGNMENT_FOLDER, DELIVERY_FOLDER]
        )
        visible_files = list_files(self.spark, self.folder, *subdirs).filter(
            r"file_path NOT RLIKE r'/[._]'"
        )
        candidates = visible_files.withColumn(
            "file_name", file_name("file_path")
        ).selectExpr(
            "*", r"regexp_replace(file_path, r'(/file=[^/]+)/[^/]+\z', '$1') AS copy"
        )
        latest_expr = r"max(struct(modified_at, copy)) OVER (PARTITION BY regexp_replace(file_name, r'\.gz\z', ''))"
        uri = concat(
            lit(f"{qualify_path(self.spark, self.folder)}/"), "file_path"
        ).alias("uri")
        latest_files = candidates.withColumn("latest", expr(latest_expr)).filter(
            "copy = latest.copy"
        )
        return latest_files.select("file_name", uri, "size_bytes")

    def _lines(self, subdir: str, pattern: str) -> DataFrame:
        if not exists(self.spark, self._path(subdir)):
            return create_empty_df(self.spark, TABLE_SCHEMAS["delivered_lines"])
        return read_lines(self.spark, self._path(subdir), pattern)

    def _from_files(self, name: str) -> DataFrame:
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(self.folder)
        match name:
            case "manifest_lines":
                return read_lines(self.spark, self._path(MANIFEST_FILE))
            case "genome_lines":
                return read_lines(self.spark, self._path(GENOME_FILE))
            case "raw_reads":
                # Add a placeholder read with no bases for each corrupt run, so downstream validation fails the run.
                reads = self.reads()
                placeholder_reads = reads.errors("error").selectExpr(
                    "run_id", "'' AS read_name", "1 AS mate"
                )
                return reads.rows.unionByName(
                    placeholder_reads, allowMissingColumns=True
                )
            case "alignments":
                return self.sam_records().undamaged()
            case "delivered_lines":
                return self._lines(DELIVERY_FOLDER, "*")
            case "report_files":
                return read_report_files(self.spark, self._path(REPORT_FOLDER))
            case "qc_archives":
                return read_qc_archives(self.spark, self._path(QC_ARCHIVE_FOLDER))
            case "metric_files":
                return read_text_files(self.spark, self._path(RECORD_FOLDER))
            case "store_files":
                return list_files(
                    self.spark, self.folder, WORK_FOLDER, ALIGNMENT_FOLDER
                )
            case "failure_log":
                return read_text_files(
                    self.spark, self._path(REPORT_FOLDER), "*.FAILED"
                ).selectExpr(
                    r"regexp_replace(file_name, r'\.FAILED\z', '') AS run_id",
                    "body AS error_text",
                    "modified_at AS failed_at",
                )
            case "archive_spots":
                return create_empty_df(self.spark, TABLE_SCHEMAS[name])
            case _:
                raise FileNotFoundError(self._path(f"{name}.parquet"))
