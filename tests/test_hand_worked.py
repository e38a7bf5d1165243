"""Tests with hand-calculated expected values for QC thresholds, insert size rounding, depth and streaming monitors."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from readloom.cli import MONITORS
from readloom.plans.alignments import insert_size_stats
from readloom.plans.coverage import contig_coverage
from readloom.plans.quality import read_qc_verdicts
from tests.compare import collect_rows
from tests.odd_site import (
    BASE_TIMESTAMP,
    bases,
    fasta_lines,
    add_line_numbers,
    metric_file_row,
    write_site,
)
from tests.test_streaming import run_monitor_stream


def reads(*count_seq_pairs: tuple[int, str]) -> list[tuple]:
    return [
        ("r", seq, "I" * len(seq))
        for count, seq in count_seq_pairs
        for _ in range(count)
    ]


def qualities(*scores: int) -> list[tuple]:
    return [("r", "A", chr(33 + score)) for score in scores]


def reads_with_tile_quality_gap(gap: int) -> list[tuple]:
    """Return reads from two tiles, with the lower-quality tile `gap / 2` below their mean quality."""
    return [
        (f"m:1:c:1:{tile}:5:5", "A", chr(33 + quality))
        for tile, quality in ((1, 40), (2, 40 - gap))
    ]


def reads_with_overrepresented_sequence(copies: int, total: int) -> list[tuple]:
    return reads((copies, "ACGT"), *((1, bases(n, 20)) for n in range(total - copies)))


def reads_with_gc_distribution(*counts: int) -> list[tuple]:
    """Return `counts[i]` reads with a GC content of `50 + i` percent, for each `i`."""
    return reads(
        *((count, "G" * gc + "A" * (100 - gc)) for gc, count in enumerate(counts, 50))
    )


# Boundary cases for each QC module, in order of expected status: PASS, WARN, WARN, FAIL.
THRESHOLD_CASES = [
    ("Per base sequence quality", [qualities(median) for median in (25, 24, 20, 19)]),
    (
        "Per base sequence quality",
        [qualities(quartile, 40, 40, 40) for quartile in (10, 9, 5, 4)],
    ),
    (
        "Per tile sequence quality",
        [reads_with_tile_quality_gap(gap) for gap in (10, 11, 20, 21)],
    ),
    (
        "Per sequence quality scores",
        [qualities(mode, mode, 40) for mode in (27, 26, 20, 19)],
    ),
    (
        "Per base sequence content",
        [reads((a, "A"), (100 - a, "T")) for a in (55, 56, 60, 61)],
    ),
    # These deviate from their fitted normal distributions by 14.3, 16.6, 27.2 and 30.2 percent.
    (
        "Per sequence GC content",
        [
            reads_with_gc_distribution(tail, 100 - 2 * tail, tail)
            for tail in (24, 25, 29, 30)
        ],
    ),
    ("Per base N content", [reads((n, "N"), (100 - n, "A")) for n in (5, 6, 20, 21)]),
    (
        "Sequence Length Distribution",
        [reads((1, "AC"), (1, other)) for other in ("GT", "GTA", "G", "")],
    ),
    (
        "Sequence Duplication Levels",
        [
            reads_with_overrepresented_sequence(duplicates + 1, 100)
            for duplicates in (30, 31, 50, 51)
        ],
    ),
    (
        "Overrepresented sequences",
        [
            reads_with_overrepresented_sequence(copies, 1000)
            for copies in (1, 2, 10, 11)
        ],
    ),
    (
        "Adapter Content",
        [reads((n, "CAGATCGGAAGAG"), (100 - n, "C" * 13)) for n in (5, 6, 10, 11)],
    ),
]


def test_qc_status_changes_exactly_at_each_threshold(spark, tmp_path):
    rows, expected = [], {}
    for module_idx, (module, cases) in enumerate(THRESHOLD_CASES):
        for case_idx, (case_reads, status) in enumerate(
            zip(cases, ("PASS", "WARN", "WARN", "FAIL"))
        ):
            rows += [
                (f"{module_idx}-{case_idx}", name, 1, seq, qual)
                for name, seq, qual in case_reads
            ]
            expected[f"{module_idx}-{case_idx}", module] = status
    verdicts = read_qc_verdicts(spark, write_site(tmp_path, raw_reads=rows)).collect()
    assert {
        (run, module): status
        for run, _, module, status in verdicts
        if (run, module) in expected
    } == expected


def record(
    flag: int, pos: int = 1, cigar: str = "5M", tlen: int = 0, run: str = "run"
) -> tuple:
    return run, "r", flag, "c", pos, 60, cigar, "c", 1, tlen, None, None


def test_insert_size_stats_round_half_to_even_and_trim_only_extreme_outliers(
    spark, tmp_path
):
    sizes = {
        "down": [300, 300, 300, -301],
        "up": [300, 301, 301, 301],
        "tail_kept": [100] * 99 + [9_000],
        "tail_cut": [100] * 100 + [9_000],
    }
    site = write_site(
        tmp_path,
        alignments=[
            record(65, tlen=size, run=run) for run in sizes for size in sizes[run]
        ],
    )
    rows = insert_size_stats(spark, site).collect()
    stats = {row.run_id: (row.insert_size_mean, row.insert_size_sd) for row in rows}
    assert stats == {
        "down": (300.2, 0.4),
        "up": (300.8, 0.4),
        "tail_kept": (179, 786),
        "tail_cut": (100, 0),
    }


def test_depth_counts_aligned_bases_of_eligible_records_within_contig_bounds(
    spark, tmp_path
):
    # Covered: 1-10; 6-8 and 13-15, around a deletion; 98-100, clipped to the contig. The rest are excluded by flag.
    records = [
        record(0, 1, "10M"),
        record(16, 6, "2S3M4D1I3M"),
        record(2048, 98),
        *map(record, (4, 256, 512, 1024)),
    ]
    site = write_site(
        tmp_path,
        alignments=records,
        genome_lines=add_line_numbers(fasta_lines({"c": bases("c", 100)})),
    )
    (row,) = contig_coverage(spark, site).collect()
    assert (row.covered_bases, row.mean_depth, row.breadth, row.max_depth) == (
        16,
        0.19,
        0.16,
        2,
    )


def timestamp_after(hours: int):
    return BASE_TIMESTAMP + timedelta(hours=hours)


def made(run: str, hours: int, delay: int) -> tuple:
    metrics = {
        "sample_id": run,
        "total_reads": 10,
        "mapped_reads": 7,
        "timestamp": timestamp_after(hours).timestamp(),
    }
    return metric_file_row(metrics, delay=delay)


MONITOR_CASES = {
    "mapping_rates": (
        list(map(record, (99, 147, 73, 133, 99 + 1024, 256, 2048, 4, 99 + 512))),
        [("run", 8, 4, 0.5, 3, 0.375, 1, 0.125, 1, 0.125)],
    ),
    "read_quality": (
        [
            ("run", "a", 1, "ACn", "I?>"),
            ("run", "b", 1, "N", '"'),
            ("run", "c", 1, "AC", "I"),
        ],
        [("run", 1, 2, 4, 25.0, 0.5, 0.5)],
    ),
    "pair_mates": (
        [
            ("run", "a", 1, "ac", "II"),
            ("run", "a", 2, "G", "#"),
            ("run", "a", 2, "G", "#"),
            ("run", "b", 1, "T", "I"),
        ],
        [("run", "a", "AC", "II", "G", "#")],
    ),
    "daily_completions": (
        [made("a", 0, 3600), made("b", 23, 3601), made("c", 24, 0)],
        [(date(2025, 5, 1), 2, 20, 14, 1), (date(2025, 5, 2), 1, 10, 7, 0)],
    ),
    "run_progress": (
        [
            ("work/a/fastq/a_2.fastq", 1, timestamp_after(3)),
            ("work/a/fastq/a_1.fastq", 1, timestamp_after(2)),
            ("cram/a.cram", 1, timestamp_after(4)),
            ("work/a/sra/a/a.sra", 1, timestamp_after(1)),
            ("cram/b.cram.crai", 1, timestamp_after(1)),
        ],
        [
            ("a", timestamp_after(1), timestamp_after(3), None, "extracted"),
            ("b", None, None, None, "incomplete"),
        ],
    ),
}


@pytest.mark.parametrize("name", MONITOR_CASES)
def test_monitor_matches_expected_result_after_two_batches(spark, tmp_path, name):
    monitor, (rows, expected) = MONITORS[name], MONITOR_CASES[name]
    for batch in (0, 1):
        site = write_site(tmp_path / f"part{batch}", **{monitor.table: rows[batch::2]})
        run_monitor_stream(
            spark,
            monitor,
            pq.read_table(f"{site}/{monitor.table}.parquet"),
            tmp_path,
            state_partitions=2,
        )
    assert (
        sorted(
            tuple(row.values())
            for row in collect_rows(monitor.read(spark, str(tmp_path)))
        )
        == expected
    )
