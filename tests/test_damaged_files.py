"""Tests for file-based runs: only pending runs are read, and a corrupt file fails only its own run.

The files are synthetic, and some are deliberately corrupted.
"""

import gzip
import json
from pathlib import Path

import pytest

from readloom.plans.alignments import flag_counts
from readloom.plans.cohort import sample_rollup
from readloom.plans.coverage import gene_depth_anomalies
from readloom.sources import fastq, line_groups, sam
from readloom.sources.site import Site
from tests.odd_site import CONTIGS, simulate_read_pair
from tests.test_files import write_file

SAM_LINE = "r\t0\tchrA\t5\t60\t4M\t*\t0\t0\tACGT\tIIII"


def fastq_text(mate: int, num_pairs: int = 3) -> str:
    reads = (
        simulate_read_pair(CONTIGS["chrA"], 100 + n, 300)[mate - 1]
        for n in range(num_pairs)
    )
    return "".join(
        f"@r{n}/{mate}\n{seq}\n+\n{'@' * len(seq)}\n" for n, seq in enumerate(reads)
    )


def write_paired_fastq(directory: Path, run: str) -> None:
    for mate in (1, 2):
        write_file(directory / f"{run}_{mate}.fastq.gz", fastq_text(mate))


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[:-12])


@pytest.fixture
def opened(monkeypatch):
    """Record the names of all files passed to ``read_line_groups``."""
    file_names = set()

    def spy_read_line_groups(files_df, group_size):
        file_names.update(file.file_name for file in files_df.collect())
        return line_groups.read_line_groups(files_df, group_size)

    for module in (fastq, sam):
        monkeypatch.setattr(module, "read_line_groups", spy_read_line_groups)
    return file_names


@pytest.mark.parametrize("split_bytes", [1, 7, 150, 10**6])
def test_records_stay_intact_and_ordered_across_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(line_groups, "SPLIT_BYTES", split_bytes)
    lines = [
        line for n in range(9) for line in (f"@r{n}", "A" * (n % 4), "+", "@" * (n % 4))
    ]
    write_file(tmp_path / "delivered/plain_1.fastq", lines)
    write_file(tmp_path / "delivered/unended_1.fastq", "\n".join(lines[:-4]))
    (tmp_path / "delivered/members_1.fastq.gz").write_bytes(
        b"".join(gzip.compress(f"{x}\n".encode()) for x in lines)
    )
    for part, (start, stop) in enumerate(
        [(0, 5), (5, 6), (6, 6), (6, 7), (7, 12), (12, 36)]
    ):
        write_file(
            tmp_path / f"delivered/file=parts_1.fastq/part-{part}", lines[start:stop]
        )
    site = Site(spark, str(tmp_path))
    records_df = site.fastq_records(site.run_files(fastq.FASTQ_NAME)).select(
        "run_id", "record_no", "read_name", "seq"
    )
    record_counts = {"members": 9, "parts": 9, "plain": 9, "unended": 8}
    expected = [
        (run, n + 1, f"r{n}", "A" * (n % 4))
        for run, count in record_counts.items()
        for n in range(count)
    ]
    assert sorted(records_df.collect()) == expected
