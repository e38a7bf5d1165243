"""Tests that file-based and table-based sites give the same results, and that outputs can be read back."""

import csv
import gzip
import json
import logging
from pathlib import Path

import pytest

from readloom import cli
from readloom.paths import encode_file_name
from readloom.plans import genome, quality, runs
from readloom.plans.alignments import write_alignment_reports
from readloom.sinks.outputs import Outputs
from readloom.sources.fastq import parse_fastq
from readloom.sources.files import read_lines
from tests.brute_force import archive_lines, group_by_keys, stated
from tests.compare import assert_same_rows, collect_rows
from tests.odd_site import (
    CONTIGS,
    fasta_lines,
    build_edge_case_tables,
    simulate_read_pair,
)


def write_file(path: Path, content: str | bytes | list[str]) -> str:
    text = (
        "".join(f"{line}\n" for line in content)
        if isinstance(content, list)
        else content
    )
    raw = text.encode() if isinstance(text, str) else text
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(raw) if path.suffix == ".gz" else raw)
    return str(path)


def get_table_lines(table_name: str) -> list[str]:
    return [line for _, line in sorted(build_edge_case_tables()[table_name])]


@pytest.fixture(scope="module")
def file_site(tmp_path_factory):
    """Write the edge-case site as the raw files that its tables represent."""
    site_dir = tmp_path_factory.mktemp("plain") / "a site"
    tables = build_edge_case_tables()
    write_file(site_dir / "SraRunTable.tsv", get_table_lines("manifest_lines"))
    write_file(site_dir / "genome.fa", get_table_lines("genome_lines"))
    sources = [
        ("logs", "report_files", 3),
        ("fastqc", "qc_archives", 3),
        ("metrics/samples", "metric_files", 1),
    ]
    for subdir, table_name, content_index in sources:
        for row in tables[table_name]:
            write_file(site_dir / subdir / encode_file_name(row[0]), row[content_index])
    for name in {row[0] for row in tables["delivered_lines"]}:
        lines = [
            line
            for file_name, _, line in sorted(tables["delivered_lines"])
            if file_name == name
        ]
        write_file(site_dir / "delivered" / encode_file_name(name), lines)
    return str(site_dir)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "job",
    [
        genome.genome_tiles,
    ],
)
def test_file_and_table_inputs_give_same_results(spark, odd_site, file_site, job):
    assert_same_rows(
        collect_rows(job(spark, file_site)), stated(job.__name__, odd_site)
    )


def test_qc_module_overview(spark, site):
    statuses, expected = ["PASS", "WARN", "FAIL"], []
    lines = (
        line
        for line in archive_lines(site)
        if line["status"] in statuses and line["mate"] in (1, 2)
    )
    for module, module_lines in group_by_keys(lines, "qc_module").items():
        files = group_by_keys(module_lines, "run_id", "mate")
        max_severity = {
            key: max(statuses.index(line["status"]) for line in rows)
            for key, rows in files.items()
        }
        mate1_severity = {
            run: rank for (run, mate), rank in max_severity.items() if mate == 1
        }
        deltas = [
            max_severity[run, 2] - rank
            for run, rank in mate1_severity.items()
            if (run, 2) in max_severity
        ]
        status_counts = [list(mate1_severity.values()).count(rank) for rank in range(3)]
        expected.append(
            (
                module,
                *status_counts,
                len(deltas),
                sum(n > 0 for n in deltas),
                sum(n < 0 for n in deltas),
            )
        )
    assert sorted(quality.qc_module_overview(spark, site).collect()) == sorted(expected)


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, tiny_splits):
    files = {
        name: [f"{name}{n}" * (n % 7) for n in range(40)]
        for name in ("a.txt", "b.txt", "c.txt.gz")
    }
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    expected = [
        (name, n + 1, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == expected


def test_prepare_genome_reads_gzipped_fasta(spark, odd_site, empty_site, tmp_path):
    path = write_file(tmp_path / "genome.fa.gz", get_table_lines("genome_lines"))
    contigs_df = genome.prepare_genome(spark, empty_site, genome_path=path)
    assert_same_rows(collect_rows(contigs_df), stated("prepare_genome", odd_site))


def test_load_manifest_with_custom_sample_field(spark, empty_site, tmp_path):
    lines = [
        "Run\tx\tSample",
        " R2 \tx\t root\r",
        "R4\tx",
        "\tx\tleaf",
        " Run\tx\tSample",
    ]
    lines += ['R5\t"a\tb"\tc', "R2\tx\tstem"]
    manifest_df = runs.load_manifest(
        spark, empty_site, write_file(tmp_path / "runs.tsv", lines), sample_field=2
    )
    assert sorted(manifest_df.drop("study", "instrument").collect()) == [
        (2, "R2", "root", True),
        (3, "R4", "UNKNOWN", True),
        (5, "Run", "Sample", True),
        (6, "R5", 'b"', True),
        (7, "R2", "stem", False),
    ]


def fastq_records(spark, directory) -> list[dict]:
    return collect_rows(
        parse_fastq(read_lines(spark, directory)).drop("error", "lines")
    )


def test_reports_are_complete_and_in_genome_order(spark, odd_site, out):
    write_alignment_reports(spark, odd_site, out)
    # This run contains only two copies of the same secondary alignment.
    flags = Path(out, "logs/secondary_only.flagstat.txt").read_text().splitlines()
    assert len(flags) == 16 and flags[6:8] == [
        "2 + 0 mapped (100.00% : N/A)",
        "0 + 0 primary mapped (N/A : N/A)",
    ]
    contigs = (
        Path(out, "logs/noise.idxstats.txt").read_text(encoding="utf-8").splitlines()
    )
    assert [line.split("\t")[0] for line in contigs] == [*CONTIGS, "unknown", "*"]


def test_cli_processes_input_directory_in_place(spark, tmp_path, caplog):
    manifest_runs = ("fresh", "mapped", "cut", "cram_only", "beyond")
    write_file(
        tmp_path / "SraRunTable.tsv", [f"{run}\t{run} sample" for run in manifest_runs]
    )
    write_file(tmp_path / "genome.fa", fasta_lines(CONTIGS))
    for run in ("fresh", "cut", "beyond"):
        for mate, seq in enumerate(
            simulate_read_pair(CONTIGS["chrA"], 100, 300), start=1
        ):
            record = [f"@r/{mate}", seq, "+", "I" * 70]
            write_file(
                tmp_path / f"work/{run}/fastq/{run}_{mate}.fastq.gz",
                record[:2] if run == "cut" else record,
            )
    write_file(
        tmp_path / "cram/mapped.sam", ["r\t0\tchrA\t5\t60\t4M\t*\t0\t0\tACGT\tIIII"]
    )
    for name in ("cram_only.cram", "cram_only.cram.crai"):
        write_file(tmp_path / "cram" / name, b"")

    cli_args = "--sample-field 1 --max-samples 4 --no-qc --no-summary".split()
    with caplog.at_level(logging.INFO, "readloom"):
        assert cli.main(["run", str(tmp_path), "--out", str(tmp_path), *cli_args]) == 0
        assert cli.main(["run", str(tmp_path), "--out", str(tmp_path), *cli_args]) == 0
    assert caplog.messages == ["runs newly completed: 2", "runs newly completed: 0"]
    records = [
        json.loads(path.read_bytes())
        for path in sorted((tmp_path / "metrics/samples").iterdir())
    ]
    metrics = [
        (record["sample_name"], record["mapped_reads"], record["fastqc_pass"])
        for record in records
    ]
    assert metrics == [("fresh sample", 2, 0), ("mapped sample", 1, 0)]
    assert {
        row.run_id for row in Outputs(spark, str(tmp_path)).failures().collect()
    } == {"cut", "cram_only"}
    assert (
        not (tmp_path / "metrics/summary").exists()
        and not (tmp_path / "quality").exists()
    )


def test_cli_fails_on_missing_manifest(spark, tmp_path, out, capsys):
    assert cli.main(["run", str(tmp_path), "--out", out]) == 1
    assert "SraRunTable.tsv" in capsys.readouterr().err and not Path(out).exists()


def test_cli_distinguishes_missing_directory_from_empty_site(spark, tmp_path):
    assert cli.main(["job", "flag_counts", str(tmp_path / "mistyped")]) == 1
    (tmp_path / "cram").mkdir()
    assert cli.main(["job", "flag_counts", str(tmp_path)]) == 0


def test_cli_lists_jobs_and_saves_job_output(spark, odd_site, out, capsys):
    assert cli.main(["list"]) == 0 and "flag_counts" in capsys.readouterr().out
    assert cli.main(["job", "flag_counts", odd_site, "--save", out]) == 0
    assert_same_rows(
        collect_rows(spark.read.parquet(out)), stated("flag_counts", odd_site)
    )
