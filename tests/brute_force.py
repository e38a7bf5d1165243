"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cache

import numpy as np

from readloom.plans.sql import load_sql
from tests.compare import run_sql, read_table_rows
from tests.odd_site import other_strand


@cache
def stated(name: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql(name), data_dir)


def group_by_keys(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def load_contig_sequences(data_dir: str) -> dict[str, str]:
    contigs = sorted(
        stated("contig_sequences", data_dir), key=lambda row: row["contig_id"]
    )
    return {row["contig"]: row["bases"] for row in contigs}


def canonical_kmers(seq: str, k: int = 19) -> list[str]:
    kmers = (seq[start : start + k].upper() for start in range(len(seq) - k + 1))
    return [min(kmer, other_strand(kmer)) for kmer in kmers if not kmer.strip("ACGT")]


@cache
def best_score(read: str, window: str) -> int:
    """Return the best Smith-Waterman local alignment score, computing the matrix one row at a time."""
    ref_codes = np.array([ord(base) if base in "ACGT" else -1 for base in window])
    positions = np.arange(len(window) + 1)
    row = np.zeros(len(positions), int)
    insertion_row = np.full(len(positions), -99)
    max_score = 0
    for base in read:
        insertion_row = np.maximum(insertion_row - 1, row - 7)
        row = np.maximum(
            np.append(0, row[:-1] + np.where(ref_codes == ord(base), 1, -4)),
            insertion_row,
        ).clip(0)
        row = np.maximum(row, np.maximum.accumulate(row + positions) - positions - 6)
        max_score = max(max_score, row.max())
    return int(max_score)


def rescore_alignment(
    read: str, contig: str, pos: int, cigar: str
) -> tuple[int, int, int]:
    """Recompute an alignment's score, edit distance and reference end position from its CIGAR string."""
    assert re.fullmatch(r"(\d+S)?(\d+[MID])+(\d+S)?", cigar)
    score, edits, read_pos, ref_pos = 0, 0, 0, pos - 1
    for count, op in re.findall(r"(\d+)(.)", cigar):
        n = int(count)
        if op == "M":
            aligned_bases = zip(
                read[read_pos : read_pos + n],
                contig[ref_pos : ref_pos + n],
                strict=True,
            )
            mismatches = sum(a != b or a not in "ACGT" for a, b in aligned_bases)
            score = score + n - 5 * mismatches
            edits = edits + mismatches
        elif op != "S":
            score, edits = score - 6 - n, edits + n
        read_pos = read_pos + n * (op != "D")
        ref_pos = ref_pos + n * (op in "MD")
    assert read_pos == len(read)
    return score, edits, ref_pos


@cache
def archive_lines(data_dir: str) -> list[dict]:
    rows = []
    for archive in read_table_rows(data_dir, "qc_archives"):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
            names = sorted(
                name
                for name in zip_file.namelist()
                if re.fullmatch(r"(.*/)?summary\.txt", name)
            )
            lines = (
                zip_file.read(sorted(names, key=len)[0])
                .decode()
                .replace("\r\n", "\n")
                .split("\n")
            )
            qc_results = [
                (n, *line.split("\t")[:2])
                for n, line in enumerate(lines, start=1)
                if "\t" in line
            ]
        except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
            qc_results = [(0, None, None)]
        archive_key = {"run_id": archive["run_id"], "mate": archive["mate"]}
        rows += [
            archive_key | dict(zip(("line_no", "status", "qc_module"), result))
            for result in qc_results
        ]
    return rows


def get_mate_1_statuses(qc_results: Iterable[dict]) -> dict[str, list[str | None]]:
    results_by_run = group_by_keys(
        (result for result in qc_results if result["mate"] == 1), "run_id"
    )
    return {
        run_id: [result["status"] for result in run_results]
        for run_id, run_results in results_by_run.items()
    }


def load_sample_names(data_dir: str) -> dict[str, str]:
    return {
        row["run_id"]: row["sample_name"]
        for row in stated("load_manifest", data_dir)
        if row["is_first"]
    }


def find_connected_components(
    nodes: Iterable[Hashable], neighbours: Callable[[Hashable], Iterable[Hashable]]
) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours(node)
            } - component
        unvisited -= component
        components.append(component)
    return components
