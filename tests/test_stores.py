"""Tests that committed data persists and is reused, and that uncommitted output from interrupted jobs is never read."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from readloom.execution import checkpoint, get_checkpoint_dir, stage
from readloom.plans.alignments import mark_duplicate_pairs, store_sorted_alignments
from readloom.plans.genome import load_genome, prepare_genome
from readloom.plans.inputs import load_all_alignments
from readloom.plans.quality import read_qc_verdicts
from readloom.plans.runs import apply_function_per_run
from readloom.schemas import ALIGNMENT_SCHEMA
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site
from tests.brute_force import group_by_keys, select_columns, stated
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.odd_site import write_site


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted before it commits."""


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    try:
        assert checkpoint(spark.range(3)).count() == stage(spark.range(3)).count() == 3
    finally:
        spark.conf.set("spark.checkpoint.dir", original_dir)
    assert (
        len(list(tmp_path.glob("*/rdd-*"))) == len(list(tmp_path.glob("stage-*"))) == 1
    )


def test_interrupted_write_preserves_previous_snapshot(spark, out):
    table = Outputs(spark, out).snapshots("table")
    table.write(spark.range(3))
    with pytest.raises(SimulatedInterruption), table.replace() as snapshot_dir:
        spark.range(5).write.parquet(snapshot_dir)
        raise SimulatedInterruption
    assert table.read().count() == 3


def test_uncommitted_rows_are_never_read(spark, out):
    store = Outputs(spark, out).by_run("table")
    df = spark.createDataFrame([("a", 1)], "run_id string, n int")
    with store.batch(df) as batch_dir:
        df.write.parquet(f"{batch_dir}/rows")
    with pytest.raises(SimulatedInterruption), store.batch(df) as batch_dir:
        df.selectExpr("explode(array('a', 'b')) AS run_id", "2 AS n").write.parquet(
            f"{batch_dir}/rows"
        )
        raise SimulatedInterruption
    assert store.read("rows", "run_id string, n int").collect() == [("a", 1)]


def test_stored_alignments_are_sorted_queryable_by_region_and_overwritten_per_run(
    spark, odd_site, out, uncoalesced
):
    store_sorted_alignments(spark, odd_site, out)
    store = Outputs(spark, out).alignments
    site = Site(spark, odd_site)
    locations = dict(store.locations().collect())
    for run_dir in locations.values():
        part_files = sorted(Path(run_dir).glob("*.parquet"))
        records = [
            row
            for part_file in part_files
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        sort_keys = [
            [
                (record[key] is None, record[key])
                for key in ("contig_id", "contig", "pos")
            ]
            for record in records
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)

    region_df = store.region("mapped", "chrA", 1000, 1200)
    contig_records = group_by_keys(
        stated("parsed_alignments", odd_site), "run_id", "contig"
    )["mapped", "chrA"]
    expected = [
        record["pos"]
        for record in contig_records
        if record["pos"] <= 1200 and record["record_end"] >= 1000
    ]
    assert expected and sorted(record.pos for record in region_df.collect()) == sorted(
        expected
    )
    assert store.region("never stored", "chrA", 1, 9).isEmpty()
    single_run_df = store.records(spark.createDataFrame([("mapped",)], "run_id string"))
    assert {Path(file).parent.name for file in single_run_df.inputFiles()} == {
        "run=mapped"
    }

    renamed_run_df = spark.createDataFrame(
        [("mapped", "renamed")], "run_id string, sample_name string"
    )
    store.write(site.table("alignments"), renamed_run_df, load_genome(site).contigs)
    assert {
        run for run, run_dir in store.locations().collect() if run_dir != locations[run]
    } == {"mapped"}
    assert store.records().count() == len(read_table_rows(odd_site, "alignments"))


def test_duplicate_flag_is_updated_only_on_primary_alignments_of_evaluated_pairs(
    spark, site, out
):
    mark_duplicate_pairs(spark, site, out)
    results_by_pair = group_by_keys(
        stated("mark_duplicate_pairs", site), "run_id", "read_name"
    )
    expected = []
    for record in stated("parsed_alignments", site):
        flag = record["flag"]
        pair_results = results_by_pair[record["run_id"], record["read_name"]]
        if pair_results and record["is_aligned"] and not flag & 0x900:
            flag = flag & ~0x400 | 0x400 * pair_results[0]["is_duplicate"]
        expected.append(record | {"flag": flag})
    stored_df = Outputs(spark, out).marked_alignments.read("records", ALIGNMENT_SCHEMA)
    assert_same_rows(
        collect_rows(stored_df), select_columns(expected, *stored_df.columns)
    )


def test_duplicate_flags_are_visible_downstream_until_run_is_overwritten(
    spark, tmp_path, out
):
    records = [
        (run, name, flag, "chr", pos, 60, "4M", "chr", 12 - pos, 0, "ACGT", "IIII")
        for run in "abc"
        for name in ("first", "second")
        for flag, pos in ((99, 1), (147, 11))
    ]
    site = Site(spark, write_site(tmp_path, alignments=records))

    def count_duplicate_flags(runs=None):
        return Counter(
            (row.run_id, row.flag >= 0x400)
            for row in load_all_alignments(site, out, runs).collect()
        )

    for run in "ab":
        mark_duplicate_pairs(spark, str(tmp_path), out, [run])
    assert count_duplicate_flags() == {
        ("a", False): 2,
        ("a", True): 2,
        ("b", False): 2,
        ("b", True): 2,
        ("c", False): 4,
    }
    contigs_df = spark.createDataFrame(
        [("chr", 0, 20)], "contig string, contig_id int, length long"
    )
    overwritten_run_df = spark.createDataFrame(
        [("a", "sample")], "run_id string, sample_name string"
    )
    Outputs(spark, out).alignments.write(
        site.table("alignments"), overwritten_run_df, contigs_df
    )
    assert count_duplicate_flags(["a", "b"]) == {
        ("a", False): 4,
        ("b", False): 2,
        ("b", True): 2,
    }


def test_only_missing_genome_table_is_rebuilt(spark, odd_site, out):
    prepare_genome(spark, odd_site, out)
    (genome_dir,) = Path(out, "genome").iterdir()
    (genome_dir / "seeds/CURRENT").unlink()
    assert_same_rows(
        collect_rows(prepare_genome(spark, odd_site, out)),
        stated("prepare_genome", odd_site),
    )
    assert Counter(version.parent.name for version in genome_dir.glob("*/2*")) == {
        "contigs": 1,
        "tiles": 1,
        "seeds": 2,
    }


def test_genomes_are_cached_separately_and_store_rejects_mismatched_genome(
    spark, empty_site, tmp_path, out
):
    contig_dfs = []
    for contig in ("first", "other"):
        path = tmp_path / contig / "genome.fa"
        path.parent.mkdir()
        path.write_text(f">{contig}\nACGT\n")
        contig_dfs.append(prepare_genome(spark, empty_site, out, str(path)))
        assert [row.contig for row in contig_dfs[-1].collect()] == [contig]
    store = Outputs(spark, out).alignments
    store.require_genome(contig_dfs[0])
    with pytest.raises(ValueError, match="another genome"):
        store.require_genome(contig_dfs[1])


def test_qc_skips_already_committed_runs(spark, odd_site, out):
    store = Outputs(spark, out).by_run("quality")
    read_qc_verdicts(spark, odd_site, out)
    commits = sorted(store.committed().collect())
    base_quality_df = spark.read.parquet(f"{commits[0].folder}/base_quality")
    assert_same_rows(collect_rows(base_quality_df), stated("qc_base_quality", odd_site))
    assert len(list(Path(commits[0].folder).iterdir())) == 12

    assert_same_rows(
        collect_rows(read_qc_verdicts(spark, odd_site, out)),
        stated("read_qc_verdicts", odd_site),
    )
    assert sorted(store.committed().collect()) == commits


@pytest.mark.parametrize("runs_at_once", [1, 5])
def test_function_error_fails_only_affected_run(spark, site, out, runs_at_once):
    fields_by_line = {
        row["line_no"]: row["line"].split("\t")
        for row in read_table_rows(site, "manifest_lines")
    }
    pending_runs = group_by_keys(stated("run_stage_plan", site), "run_id")
    expected = []
    for run in (run for run in stated("load_manifest", site) if run["is_first"]):
        counts = [
            int(text)
            for text in fields_by_line[run["line_no"]][2:4]
            if re.fullmatch("[0-9]{1,18}", text)
        ]
        if run["run_id"] not in pending_runs:
            expected.append((run["run_id"], "skipped", None))
        elif len(counts) == 2 and counts[0]:
            expected.append((run["run_id"], "completed", counts[1] // counts[0]))
        else:
            expected.append((run["run_id"], "failed", None))
    results = apply_function_per_run(
        spark, site, out, runs_at_once=runs_at_once
    ).collect()
    assert sorted(result[:3] for result in results) == sorted(expected)
    assert all(bool(result.error) == (result.status == "failed") for result in results)
    assert Outputs(spark, out).failures().count() == sum(
        status == "failed" for _, status, _ in expected
    )


def test_result_schema_mismatch_fails_only_affected_run(spark, odd_site):
    def describe_run(fields):
        return (
            {"width": len(fields), "study": fields[4]}
            if len(fields) > 4
            else {"width": "too few"}
        )

    results_df = apply_function_per_run(
        spark, odd_site, function=describe_run, result_schema="width int, study string"
    )
    results_by_run = {result.run_id: result[1:4] for result in results_df.collect()}
    assert (results_by_run["fresh"], results_by_run["short"]) == (
        ("completed", 32, "S1"),
        ("failed", None, None),
    )
