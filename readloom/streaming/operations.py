"""Streaming jobs that monitor site operations: new files in the store and run failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.execution import broadcast_if_small, checkpoint
from readloom.operators.progress import classify_failures, recognise_artifacts
from readloom.streaming.monitor import SnapshotJob

BURST_GAP_MICROS = 30 * 60 * 10**6

# Artifacts required to complete each stage, in pipeline order.
_STAGES = {
    "downloaded": ["download"],
    "extracted": ["reads_1", "reads_2"],
    "aligned": ["cram", "cram_index"],
}


def stage_times(store_files: DataFrame) -> DataFrame:
    """Return each run's stage completion times and furthest ``stage``, regardless of file arrival order."""
    is_download = "file_path = format_string('work/%1$s/sra/%1$s/%1$s.sra', run_id)"
    agg_exprs = []
    for stage, artifacts in _STAGES.items():
        mtimes = ", ".join(
            f"max(if(artifact = '{artifact}', modified_at, NULL))"
            for artifact in artifacts
        )
        agg_exprs.append(
            f"if(exists(array({mtimes}), t -> t IS NULL), NULL, array_max(array({mtimes}))) AS {stage}_at"
        )
    stage_cases = " ".join(
        f"WHEN {stage}_at IS NOT NULL THEN '{stage}'" for stage in reversed(_STAGES)
    )
    return (
        recognise_artifacts(store_files)
        .filter(
            f"NOT contains(run_id, '/') AND artifact != 'sam' AND (artifact != 'download' OR {is_download})"
        )
        .groupBy("run_id")
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", f"CASE {stage_cases} ELSE 'incomplete' END AS stage")
    )


def failures_by_slot(failures: DataFrame) -> DataFrame:
    """Aggregate distinct failures by command, run and 30-minute slot. A gap between bursts never fits in one slot."""
    slot_expr = f"unix_micros(failed_at) - pmod(unix_micros(failed_at), {BURST_GAP_MICROS}) AS slot"
    return (
        classify_failures(failures)
        .groupBy("command", expr(slot_expr), "run_id")
        .agg(
            expr("min(failed_at) AS first"),
            expr("max(failed_at) AS last"),
            expr("count(*) AS failures"),
        )
    )


def join_slots_into_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each command's slots into bursts. The window sorts one row per slot, however many runs fail."""
    slots = checkpoint(slots)
    window_spec = "(PARTITION BY command ORDER BY slot)"
    gap_expr = f"unix_micros(first) - unix_micros(lag(last) OVER {window_spec})"
    bursts = (
        slots.groupBy("command", "slot")
        .agg(expr("min(first) AS first"), expr("max(last) AS last"))
        .selectExpr("command", "slot", f"{gap_expr} > {BURST_GAP_MICROS} AS opens")
        .selectExpr("command", "slot", f"count_if(opens) OVER {window_spec} AS burst")
    )
    return (
        slots.join(broadcast_if_small(bursts), ["command", "slot"])
        .groupBy("command", "burst")
        .agg(
            expr("min(first) AS first_failed_at"),
            expr("max(last) AS last_failed_at"),
            expr("sum(failures) AS failures"),
            expr("count(DISTINCT run_id) AS runs"),
        )
        .drop("burst")
    )


RUN_PROGRESS = SnapshotJob("store_files", stage_times)
FAILURE_BURSTS = SnapshotJob(
    "failure_log",
    failures_by_slot,
    has_large_state=True,
    present=join_slots_into_bursts,
)
