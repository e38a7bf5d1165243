"""The output root, where jobs persist results for reuse by later jobs and invocations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, struct, to_json

from readloom.execution import create_empty_df, new_checkpoint_path
from readloom.paths import exists
from readloom.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from readloom.sinks.alignments import AlignmentStore
from readloom.sinks.commits import RunStore, SnapshotStore
from readloom.sinks.files import write_files
from readloom.sources.files import read_text_files
from readloom.sources.records import RECORD_SUFFIX
from readloom.sources.site import RECORD_FOLDER, REPORT_FOLDER


@dataclass(frozen=True)
class Outputs:
    """Access to the stores under one output root, which may be the site's own data folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Outputs":
        """Return the outputs under ``root``, defaulting to a new folder on shared storage."""
        return cls(spark, root or new_checkpoint_path(spark, "outputs"))

    @property
    def alignments(self) -> AlignmentStore:
        """The store of sorted alignments for each run."""
        return AlignmentStore(self.spark, f"{self.root}/alignments")

    @property
    def marked_alignments(self) -> RunStore:
        """The store of duplicate-marked alignments for each run."""
        return self.by_run("marked_alignments")

    @property
    def report_folder(self) -> str:
        """The folder of the per-run text reports."""
        return f"{self.root}/{REPORT_FOLDER}"

    def by_run(self, name: str) -> RunStore:
        """Return the per-run store with the given name."""
        return RunStore(self.spark, f"{self.root}/{name}")

    def snapshots(self, name: str) -> SnapshotStore:
        """Return the snapshot store with the given name."""
        return SnapshotStore(self.spark, f"{self.root}/{name}")

    def publish(self, records: DataFrame) -> None:
        """Atomically write ``RUN.json`` for each record. Existing files are never overwritten."""
        body = to_json(
            struct(*RECORD_FIELDS), {"ignoreNullFields": "false", "pretty": "true"}
        )
        files = records.select(
            expr(f"sample_id || '{RECORD_SUFFIX}' AS file_name"), body.alias("body")
        )
        write_files(files, f"{self.root}/{RECORD_FOLDER}", keep_existing=True)

    def with_published(self, metric_files: DataFrame) -> DataFrame:
        """Union a site's metric files with those published under this root, preferring the site's on name conflicts."""
        published_files = read_text_files(self.spark, f"{self.root}/{RECORD_FOLDER}")
        return metric_files.unionByName(
            published_files.join(metric_files, "file_name", "left_anti")
        )

    def log_failures(self, runs: DataFrame) -> None:
        """Append the rows of ``runs`` that have an ``error`` to the failure log."""
        failures = runs.filter("error IS NOT NULL")
        failures = failures.selectExpr(
            "run_id", "error AS error_text", "current_timestamp() AS failed_at"
        )
        failures.write.mode("append").parquet(f"{self.root}/failures")

    def failures(self) -> DataFrame:
        """Read the failure log under this root."""
        if not exists(self.spark, f"{self.root}/failures"):
            return create_empty_df(self.spark, TABLE_SCHEMAS["failure_log"])
        return self.spark.read.schema(TABLE_SCHEMAS["failure_log"]).parquet(
            f"{self.root}/failures"
        )

    def quarantine(self, name: str, rejected_rows: DataFrame | None) -> None:
        """Append rejected rows to ``quarantine/NAME`` for inspection, skipping rows that are already quarantined."""
        if rejected_rows is None:
            return
        path = f"{self.root}/quarantine/{name}"
        if exists(self.spark, path):
            rejected_rows = rejected_rows.exceptAll(
                self.spark.read.schema(rejected_rows.schema).parquet(path)
            )
        rejected_rows.withColumn("quarantined_at", current_timestamp()).write.mode(
            "append"
        ).parquet(path)
