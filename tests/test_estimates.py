"""Tests that sketch- and sample-based estimates stay within their error bounds of the exact results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from readloom.operators import run_content
from readloom.operators.run_content import estimate_genome_fraction, find_similar_runs
from readloom.plans import reads
from readloom.plans.alignments import approx_insert_quantiles
from readloom.plans.genome import load_indexed_genome
from readloom.sources.site import Site
from tests.brute_force import canonical_kmers, group_by_keys, select_columns, stated
from tests.compare import collect_rows, read_table_rows
from tests.odd_site import bases, fasta_lines, add_line_numbers, write_site


def sequences_by_run(site) -> dict[str, list[str]]:
    non_null = (
        read for read in read_table_rows(site, "raw_reads") if read["seq"] is not None
    )
    return {
        run: [read["seq"].upper() for read in group]
        for run, group in group_by_keys(non_null, "run_id").items()
    }


@pytest.fixture(params=["odd_site", "large_site"])
def deep_site(request):
    return request.getfixturevalue(request.param)


def test_library_complexity_and_frequent_kmers(spark, deep_site):
    complexity = {
        row.run_id: row
        for row in reads.approx_library_complexity(spark, deep_site).collect()
    }
    frequent = group_by_keys(
        collect_rows(reads.approx_frequent_kmers(spark, deep_site)), "run_id"
    )
    for run, sequences in sequences_by_run(deep_site).items():
        non_empty = [seq for seq in sequences if seq]
        counts = Counter(kmer for seq in non_empty for kmer in canonical_kmers(seq))
        assert (run in complexity) == bool(non_empty)
        if non_empty:
            assert complexity[run].read_count == len(non_empty)
            assert complexity[run][2:] == pytest.approx(
                (len(set(non_empty)), len(counts)), rel=0.04
            )
        tolerance = counts.total() / 10_000
        assert {kmer for kmer, n in counts.items() if n > 2 * tolerance} <= {
            row["kmer"] for row in frequent[run]
        }
        for row in frequent[run]:
            assert (
                row["total_kmers"] == counts.total()
                and counts[row["kmer"]] >= tolerance
            )
            assert abs(row["estimated_count"] - counts[row["kmer"]]) <= tolerance


def test_estimates_ignore_order_case_and_duplicates(spark, tmp_path):
    rows = [("run", f"r{n}", 1, bases(n, 100), None) for n in range(1500)]
    equivalent_rows = [(*row[:3], row[3].lower(), None) for row in rows[::-1]] + rows[
        :700
    ]
    first, second = (
        reads.approx_library_complexity(
            spark, write_site(tmp_path / name, raw_reads=table)
        ).first()
        for name, table in (("first", rows), ("second", equivalent_rows))
    )
    assert first[2:] == second[2:]


def test_insert_quantiles(spark, deep_site):
    pairs = [
        record
        for record in stated("parsed_alignments", deep_site)
        if record["stands_for_pair"]
    ]
    groups = group_by_keys(pairs, "run_id") | {"*": pairs}
    actual = approx_insert_quantiles(spark, deep_site).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (run, p) for run in groups for p in (1, 5, 25, 50, 75, 95, 99)
    )
    for run, percentile, count, estimate in actual:
        sizes = [min(abs(pair["tlen"]), 2**63 - 1) for pair in groups[run]]
        assert count == len(sizes) and estimate in sizes
        assert (
            100 * sum(size < estimate for size in sizes) <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(size <= estimate for size in sizes) >= (percentile - 0.5) * count
        )


def assert_resubmissions_found(spark, site):
    sets = {
        run: set(sequences) - {""}
        for run, sequences in sequences_by_run(site).items()
        if any(sequences)
    }
    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    actual = {
        (a, b): similarity
        for a, b, similarity in reads.approx_resubmitted_runs(spark, site).collect()
    }
    assert actual and {
        pair for pair, similarity in jaccard.items() if similarity >= 0.5
    } <= set(actual)
    assert all(
        jaccard[pair] >= 0.2 and abs(jaccard[pair] - similarity) <= 0.1
        for pair, similarity in actual.items()
    )


def test_resubmitted_runs(spark, deep_site):
    assert_resubmissions_found(spark, deep_site)


def test_resubmitted_runs_with_varying_overlap(spark, tmp_path):
    rows = [
        (f"run{run:02}", "r", 1, bases(n, 30), None)
        for run in range(20)
        for n in range(25 * run, 25 * run + 300)
    ]
    assert_resubmissions_found(spark, write_site(tmp_path, raw_reads=rows))


def test_splitting_oversized_bucket_preserves_near_duplicate_pairs(spark, tmp_path):
    rows = [
        (f"run{run:02}", "r", 1, bases(n, 30), None)
        for run in range(30)
        for n in range(60)
        if n != run
    ]
    reads_df = Site(spark, write_site(tmp_path, raw_reads=rows)).table("raw_reads")
    actual = find_similar_runs(reads_df, block_members=4).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted({row[0] for row in rows}), 2)
    )


def test_shared_contaminant_does_not_create_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    contaminant = [bases(n, 30) for n in range(25)]
    run_sequences = {
        f"run{run:02}": [bases((run, n), 30) for n in range(75)] for run in range(60)
    }
    run_sequences["again"] = run_sequences["run00"][:60]
    rows = [
        (run, "r", 1, seq, None)
        for run, sequences in run_sequences.items()
        for seq in sequences + contaminant
    ]
    captured, original = [], run_content._candidates
    monkeypatch.setattr(
        run_content,
        "_candidates",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    assert_resubmissions_found(spark, write_site(tmp_path, raw_reads=rows))
    assert captured[0].count() == 1


def test_mapping_screen(spark, site):
    seeds = {canonical_kmers(row["kmer"])[0] for row in stated("seed_index", site)}
    expected = {
        run: (
            len(seqs),
            pytest.approx(
                sum(not seeds.isdisjoint(canonical_kmers(seq)) for seq in seqs)
                / len(seqs)
            ),
        )
        for run, seqs in sequences_by_run(site).items()
    }
    assert {
        row.run_id: row[1:]
        for row in reads.approx_mapping_screen(spark, site).collect()
    } == expected


def test_sampled_screen_weights_duplicate_reads_correctly(spark, tmp_path):
    contig = bases("screen", 9_000)
    sequences = [contig[n : n + 30] for n in range(8_000)] + [
        bases(n, 30) for n in range(12_000)
    ]
    rows = [("run", "r", 1, seq, "") for seq in sequences + [contig[:40]] * 10_000]
    site = Site(
        spark,
        write_site(
            tmp_path,
            genome_lines=add_line_numbers(fasta_lines({"c": contig})),
            raw_reads=rows,
        ),
    )
    reads_df, (_, index) = site.table("raw_reads"), load_indexed_genome(site)
    first, second = (
        estimate_genome_fraction(df, index, sample_size=3_000).first()
        for df in (reads_df, reads_df.repartition(5))
    )
    assert first == second and first.read_count == 30_000
    assert first.matched_share == pytest.approx(0.6, abs=0.03)


def test_downsampling_keeps_ten_percent_of_each_run(spark, site):
    sample_df = reads.downsample_read_pairs(spark, site)
    pairs = select_columns(
        (pair for pair in stated("pair_mates", site) if pair["status"] == "paired"),
        *sample_df.columns,
    )
    rows = sample_df.collect()
    assert len(set(rows)) == len(rows) and set(rows) <= {
        tuple(pair.values()) for pair in pairs
    }
    expected_counts = {
        run: math.ceil(len(group) / 10)
        for run, group in group_by_keys(pairs, "run_id").items()
    }
    assert Counter(row.run_id for row in rows) == expected_counts


def test_downsampling_is_uniform_and_deterministic(spark, tmp_path):
    rows = [
        ("run", f"M:1:F:1:{n // 3000}:{n}:1", mate, "ACGT", "IIII")
        for n in range(12_000)
        for mate in (1, 2)
    ]
    shuffled = random.Random(0).sample(rows, len(rows)) + rows[:5_000]
    first, second = (
        set(
            reads.downsample_read_pairs(
                spark, write_site(tmp_path / name, raw_reads=table)
            ).collect()
        )
        for name, table in (("first", rows), ("second", shuffled))
    )
    assert first == second and len(first) == 1_200
    assert all(
        abs(n / 1_200 - 0.25) < 0.06
        for n in Counter(pair.read_name.split(":")[4] for pair in first).values()
    )
