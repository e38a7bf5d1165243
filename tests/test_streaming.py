"""Tests that streaming monitors match batch results in any arrival order and recover from mid-batch failures."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from readloom.cli import MONITORS, main
from readloom.sources.site import Site
from readloom.streaming.monitor import SnapshotJob
from readloom.streaming.operations import FAILURE_BURSTS
from readloom.streaming.records import METRICS_SUMMARY, read_metrics_summary
from tests.brute_force import select_columns, stated
from tests.compare import assert_same_rows, collect_rows
from tests.odd_site import BASE_TIMESTAMP, write_site


def run_monitor_stream(spark, monitor, rows, base_dir: Path, **options) -> None:
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(rows, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")
    stream_df = monitor.watch(spark, str(landing_dir), maxFilesPerTrigger="1")
    monitor.start(stream_df, str(base_dir), **options).awaitTermination()


@pytest.mark.parametrize("name", MONITORS)
def test_restarted_monitor_matches_batch_result(spark, odd_site, tmp_path, name):
    monitor = MONITORS[name]
    assert monitor.read(spark, str(tmp_path)).isEmpty()
    rows = pq.read_table(f"{odd_site}/{monitor.table}.parquet")
    for batch_index in range(3):
        run_monitor_stream(
            spark, monitor, rows.take(list(range(batch_index, len(rows), 3))), tmp_path
        )
        if batch_index == 1:
            # Delete the commit log entry to simulate a crash between writing the batch and committing it.
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "checkpoint/commits" / commit_file).unlink()
    batch_df = monitor.track(Site(spark, odd_site).table(monitor.table))
    expected_df = (
        monitor.present(batch_df) if isinstance(monitor, SnapshotJob) else batch_df
    )
    assert_same_rows(
        collect_rows(monitor.read(spark, str(tmp_path))), collect_rows(expected_df)
    )


def test_large_state_uses_rocksdb_without_changing_session_conf(
    spark, odd_site, tmp_path
):
    original_conf = spark.conf.getAll
    run_monitor_stream(
        spark,
        MONITORS["pair_mates"],
        pq.read_table(f"{odd_site}/raw_reads.parquet"),
        tmp_path,
        state_partitions=2,
    )
    assert {path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")} == {
        "0",
        "1",
    }
    assert (
        "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
        and spark.conf.getAll == original_conf
    )


def test_streaming_summary_keeps_accepted_records_and_quarantines_rejected(
    spark, odd_site, tmp_path
):
    run_monitor_stream(
        spark,
        METRICS_SUMMARY,
        pq.read_table(f"{odd_site}/metric_files.parquet"),
        tmp_path,
    )
    summary_df = read_metrics_summary(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(summary_df),
        select_columns(stated("accepted_records", odd_site), *summary_df.columns),
    )
    assert (
        METRICS_SUMMARY.read(spark, str(tmp_path))
        .filter("part = 'quarantine' AND body IS NOT NULL")
        .count()
        == 12
    )


def test_json_files_are_ingested_regardless_of_modification_time(spark, tmp_path, out):
    landing_dir = tmp_path / "records"
    landing_dir.mkdir()
    for run_id, mtime in (("recent", time.time()), ("old", 0)):
        (landing_dir / f"{run_id}.json").write_text(
            json.dumps({"sample_id": run_id}, indent=2)
        )
        os.utime(landing_dir / f"{run_id}.json", (mtime, mtime))
        assert (
            main(["follow", "metrics_summary", str(landing_dir), out, "--json-files"])
            == 0
        )
    assert sorted(
        row.sample_id for row in read_metrics_summary(spark, out).collect()
    ) == ["old", "recent"]


def test_late_arriving_failure_merges_two_bursts(spark, tmp_path):
    site = write_site(
        tmp_path / "site",
        failure_log=[
            ("run", None, BASE_TIMESTAMP + timedelta(minutes=n)) for n in (7, 67, 37)
        ],
    )
    failures = pq.read_table(f"{site}/failure_log.parquet")
    burst_sizes = []
    for rows in (failures.slice(0, 2), failures.slice(1)):
        run_monitor_stream(spark, FAILURE_BURSTS, rows, tmp_path)
        burst_sizes.append(
            [
                (burst.failures, burst.runs)
                for burst in FAILURE_BURSTS.read(spark, str(tmp_path)).collect()
            ]
        )
    assert burst_sizes == [[(1, 1), (1, 1)], [(3, 1)]]
