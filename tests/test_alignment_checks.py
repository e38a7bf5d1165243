"""Tests for alignment audits and comparisons, using records with known errors."""

from pathlib import Path

from readloom.operators.alignment_checks import compare_placements
from readloom.plans.alignments import (
    audit_alignments,
    indels_by_cycle,
    write_alignment_reports,
)
from readloom.schemas import ALIGNMENT_SCHEMA
from tests.odd_site import bases, fasta_lines, add_line_numbers, write_site

CONTIG = bases("checked", 3_000)


def make_proper_pair(
    run: str, name: str, pos: int, source: int | None = None
) -> list[tuple]:
    """Build a proper pair aligned at ``pos``, taking its bases from position ``source`` if provided."""
    seq1, seq2 = (CONTIG[(source or pos) - 1 + offset :][:60] for offset in (0, 240))
    return [
        (run, name, 99, "c", pos, 60, "60M", "c", pos + 240, 300, seq1, "I" * 60),
        (run, name, 147, "c", pos + 240, 60, "60M", "c", pos, -300, seq2, "I" * 60),
    ]


def single(
    name: str,
    pos: int | None,
    flag: int = 0,
    mapq: int = 60,
    cigar: str = "50M",
    contig: str = "c",
) -> tuple:
    return "run", name, flag, contig, pos, mapq, cigar, None, None, 0, None, None


def write_alignment_site(site_dir: Path, records: list[tuple]) -> str:
    return write_site(
        site_dir,
        genome_lines=add_line_numbers(fasta_lines({"c": CONTIG})),
        alignments=records,
    )


def test_each_invalid_run_violates_only_expected_rule(spark, tmp_path):
    # Synthetic data: every run except the first deliberately violates the rule it is named after.
    records = [
        *make_proper_pair("sound", "p", 100),
        *make_proper_pair("missing_mate", "p", 100)[:1],
        *make_proper_pair("repeated_primary", "p", 100) * 2,
        make_proper_pair("mates_disagree", "p", 100)[0],
        make_proper_pair("mates_disagree", "p", 101)[1],
        *make_proper_pair("past_contig_end", "p", 2_702, source=100),
        ("unknown_contig", *single("s", 1, contig="other")[1:]),
        ("mapped_without_place", *single("s", None)[1:]),
        ("cigar_length", *single("s", 1)[1:-2], "AC", "II"),
        ("quality_length", *single("s", 1, cigar="2M")[1:-2], "AC", "I"),
    ]
    actual = (
        audit_alignments(spark, write_alignment_site(tmp_path, records))
        .filter("breaches > 0")
        .collect()
    )
    invalid = {record[0] for record in records} - {"sound"}
    assert sorted((row.run_id, row.rule, row.breaches) for row in actual) == sorted(
        (run, run, 1) for run in invalid
    )


def test_indel_cycles_follow_sequencing_orientation(spark, tmp_path):
    records = [single("r", 1, flag, cigar="4H2S8M3I5M2D7M") for flag in (0x40, 0x90)]
    actual = indels_by_cycle(spark, write_alignment_site(tmp_path, records)).collect()
    assert sorted(row[1:] for row in actual) == [
        (1, 11, 1, 0),
        (1, 19, 0, 1),
        (2, 8, 0, 1),
        (2, 13, 1, 0),
    ]


def test_stats_report_includes_qc_failed_reads(spark, tmp_path, out):
    records = make_proper_pair("run", "p", 100) + [
        single("s", 1, flag) for flag in (0x4, 0x100, 0x200, 0x400, 0x800)
    ]
    write_alignment_reports(
        spark, write_alignment_site(tmp_path / "site", records), out
    )
    stats = dict(
        line.split("\t")[1:]
        for line in Path(out, "logs/run.samtools_stats.txt").read_text().splitlines()
    )
    expected = {
        "1st fragments": 4,
        "last fragments": 1,
        "reads mapped": 4,
        "reads unmapped": 1,
        "reads paired": 2,
    }
    expected |= {
        "reads duplicated": 1,
        "reads QC failed": 1,
        "non-primary alignments": 1,
    }
    assert {label: int(stats[f"{label}:"]) for label in expected} == expected


def test_compare_placements_classifies_each_shared_read_once(spark):
    old = [
        single(name, 100)
        for name in (
            "same",
            "same",
            "touching",
            "beside",
            "turned",
            "unsure",
            "lost",
            "gone",
        )
    ]
    old += [
        single("same", 900, mapq=3),
        single("found", None, 0x4),
        single("never", 5, cigar="?"),
    ]
    new = [
        single("same", 100),
        single("touching", 149),
        single("beside", 150),
        single("turned", 100, 0x10),
    ]
    new += [
        single("unsure", 700, mapq=29),
        single("lost", 100, 0x4),
        single("lost", 100, 0x800),
    ]
    new += [single("found", 1), single("never", None, 0x4), single("extra", 1)]
    (actual,) = compare_placements(
        *(spark.createDataFrame(rows, ALIGNMENT_SCHEMA) for rows in (old, new))
    ).collect()
    expected = {
        "run_id": "run",
        "read_count": 8,
        "same_place": 2,
        "moved": 3,
        "confidently_moved": 2,
    }
    assert actual.asDict() == expected | {
        "newly_mapped": 1,
        "newly_unmapped": 1,
        "never_mapped": 1,
    }
