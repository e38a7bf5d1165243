"""Input loaders that combine a site's source data with upstream job results under the output root."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from readloom.operators.progress import stored_artifacts
from readloom.schemas import ALIGNMENT_SCHEMA
from readloom.sinks.outputs import Outputs
from readloom.sources.run_files import RunInput
from readloom.sources.sam import SAM_NAME
from readloom.sources.site import ALIGNMENT_FOLDER, Site

# Root directory of the files listed in the store_files table.
STORE_ROOT = "/data/genomics"

RunIds = Sequence[str] | None


def cram_path(store_root: str) -> Column:
    """Build a column with the path to each run's CRAM file in the site's bulk storage."""
    return concat(lit(f"{store_root}/{ALIGNMENT_FOLDER}/"), "run_id", lit(".cram"))


def load_completed_alignments(
    site: Site, runs: DataFrame | None = None, store_root: str = STORE_ROOT
) -> RunInput:
    """Load the site's mapped runs, each with its ``path``. If ``runs`` is given, only their files are opened.

    With an alignments table, a run is complete when both its CRAM file and index are listed; the table may also
    contain leftover rows from other runs. File-based sites must provide SAM, because CRAM decoding is not supported.
    """
    if not site.has_parquet("alignments"):
        return site.sam_records(runs)
    indexed_runs = stored_artifacts(site.table("store_files")).filter(
        "has_cram AND has_cram_index"
    )
    return RunInput.of_table(
        indexed_runs.select("run_id", cram_path(store_root).alias("path")),
        site.table("alignments"),
    )


def load_all_alignments(
    site: Site, out: str | None = None, runs: RunIds = None
) -> DataFrame:
    """Load alignments for all or selected runs, preferring each run's latest commit under ``out`` over site data."""
    if out is None and runs is None:
        return site.table("alignments")
    outputs = Outputs.at(site.spark, out)
    alignment_store = outputs.alignments
    marked_store = outputs.marked_alignments
    run_filter = lit(True) if runs is None else col("run_id").isin(list(runs))

    def filter_uncommitted(df: DataFrame) -> DataFrame:
        return marked_store.without_committed(
            alignment_store.without_committed(df.filter(run_filter))
        )

    if site.has_parquet("alignments"):
        records = filter_uncommitted(site.table("alignments"))
    else:
        records = site.sam_records(
            filter_uncommitted(site.run_files(SAM_NAME))
        ).undamaged()
    commits = (
        alignment_store.committed().union(marked_store.committed()).filter(run_filter)
    )
    latest_batches = commits.groupBy("run_id").agg(expr("max(batch) AS batch"))
    for store in (alignment_store, marked_store):
        latest_commits = store.committed().join(
            latest_batches, ["run_id", "batch"], "left_semi"
        )
        records = records.unionByName(
            store.read("records", ALIGNMENT_SCHEMA, latest_commits)
        )
    return records


def load_all_metric_files(site: Site, out: str | None = None) -> DataFrame:
    """Load the site's metric files together with any published under ``out``."""
    metric_files = site.table("metric_files")
    return (
        metric_files
        if out is None
        else Outputs(site.spark, out).with_published(metric_files)
    )
