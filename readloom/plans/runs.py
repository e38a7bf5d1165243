"""Jobs that track sequencing runs: manifest contents, processing progress and failure causes."""

import logging
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from readloom.execution import checkpoint
from readloom.operators.ordering import block_id_sql, add_running_totals
from readloom.operators.per_run import apply_to_runs
from readloom.operators.progress import (
    failures_by_cause,
    needed_stages,
    reconcile,
    unresolved_failures,
    work_folders,
)
from readloom.sinks.outputs import Outputs
from readloom.sources.manifest import (
    SAMPLE_FIELD,
    deduplicate_manifest,
    limit_manifest_rows,
    flag_first_occurrences,
)
from readloom.sources.records import get_finished_runs, published_records
from readloom.sources.site import Site

log = logging.getLogger(__name__)


def load_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_path: str | None = None,
    sample_field: int = SAMPLE_FIELD,
) -> DataFrame:
    """Load runs and their labels from the manifest, preserving file order and flagging duplicate runs."""
    manifest = Site(
        spark, data_dir, manifest_path, sample_field=sample_field
    ).manifest()
    return flag_first_occurrences(manifest.drop("fields"))


def trial_batch(spark: SparkSession, data_dir: str, max_samples: int = 50) -> DataFrame:
    """Dry-run an invocation limited to ``max_samples``, returning the action for each selected manifest row.

    Finished and duplicate runs count towards the limit, so rerunning with the same limit never reaches later runs.
    """
    site = Site(spark, data_dir)
    selected = checkpoint(
        limit_manifest_rows(
            site.manifest().select("line_no", "run_id", "sample_name"), max_samples
        )
    )
    numbered = add_running_totals(
        flag_first_occurrences(selected),
        [],
        block_id_sql("line_no"),
        ["line_no"],
        sums={"place": "1"},
    )
    finished = get_finished_runs(site.table("metric_files")).selectExpr(
        "run_id", "true AS is_finished"
    )
    action_expr = "CASE WHEN NOT is_first THEN 'repeat' WHEN is_finished THEN 'skip' ELSE 'process' END AS action"
    return numbered.join(finished, "run_id", "left").selectExpr(
        "place", "line_no", "run_id", "sample_name", action_expr
    )


def run_stage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unfinished runs and their pending stages."""
    site = Site(spark, data_dir)
    runs = deduplicate_manifest(site.manifest(), "sample_name")
    unfinished = runs.join(
        get_finished_runs(site.table("metric_files")), "run_id", "left_anti"
    )
    return needed_stages(
        unfinished, site.table("store_files"), site.table("qc_archives")
    )


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the stored data to find unlisted runs, runs without data and name conflicts."""
    site = Site(spark, data_dir)
    return reconcile(
        site.manifest(),
        published_records(site.table("metric_files")),
        spots=site.table("archive_spots"),
        read_rows=site.table("raw_reads"),
        alignment_rows=site.table("alignments"),
    )


def count_spots(fields: list[str]) -> int:
    """Compute a run's spot count from the spot length and total bases in its manifest row."""
    values = fields[2:4]
    if len(values) < 2 or not all(
        re.fullmatch("[0-9]{1,18}", value) for value in values
    ):
        raise ValueError(
            f"spot length and total bases must be whole numbers, not {values}"
        )
    spot_length, total_bases = map(int, values)
    return total_bases // spot_length


def apply_function_per_run(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    function: Callable[[list[str]], Any] = count_spots,
    result_schema: str = "spots bigint",
    runs_at_once: int | None = None,
) -> DataFrame:
    """Apply a function to the manifest fields of every unfinished run. An exception fails only the affected run."""
    site = Site(spark, data_dir)
    outputs = Outputs.at(spark, out)
    runs = deduplicate_manifest(site.manifest(), "fields")
    finished = get_finished_runs(site.table("metric_files"))
    results = apply_to_runs(
        runs.join(finished, "run_id", "left_anti"),
        function,
        result_schema,
        runs_at_once or spark.sparkContext.defaultParallelism,
    )
    outputs.log_failures(results)
    log.info("runs newly completed: %d", results.filter("status = 'completed'").count())
    skipped = runs.join(finished, "run_id", "left_semi").selectExpr(
        "run_id", "'skipped' AS status"
    )
    return results.unionByName(skipped, allowMissingColumns=True)


def open_failures(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the failed runs that are still unfinished, each with its latest error."""
    site = Site(spark, data_dir)
    outputs = Outputs.at(spark, out)
    failures = site.table("failure_log").unionByName(outputs.failures())
    finished = get_finished_runs(outputs.with_published(site.table("metric_files")))
    return outputs.snapshots("open_failures").write(
        unresolved_failures(failures, finished)
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures by command and exit code, including how many affected runs are still unfinished."""
    site = Site(spark, data_dir)
    return failures_by_cause(
        site.table("failure_log"), get_finished_runs(site.table("metric_files"))
    )


def work_folder_usage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the disk usage of each run's downloads and read files, and which of them can be cleaned up."""
    site = Site(spark, data_dir)
    finished = get_finished_runs(
        Outputs.at(spark, out).with_published(site.table("metric_files"))
    )
    return work_folders(site.table("store_files"), finished)
