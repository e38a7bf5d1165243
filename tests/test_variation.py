"""Tests for variant calling, gene anomaly detection from reads, read trimming and control pairs."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from readloom.plans.reads import pair_mates, trim_read_pairs
from readloom.plans.sql import load_sql
from readloom.plans.variation import call_variant_sites, gene_anomalies_from_reads
from readloom.sinks.outputs import Outputs
from tests.brute_force import (
    load_contig_sequences,
    group_by_keys,
    select_columns,
    stated,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.odd_site import bases, write_site


def reference_pileup(site) -> list[tuple]:
    duplicate_status_by_pair = group_by_keys(
        stated("mark_duplicate_pairs", site), "run_id", "read_name"
    )
    filtered_records = []
    for record in stated("parsed_alignments", site):
        flag = record["flag"]
        duplicate_status = duplicate_status_by_pair[
            record["run_id"], record["read_name"]
        ]
        if duplicate_status and record["is_aligned"] and not flag & 0x900:
            flag = flag & ~0x400 | 0x400 * duplicate_status[0]["is_duplicate"]
        if (
            record["mapq"] >= 20
            and not flag & 0x800
            and 0 < len(record["qual"] or "") == len(record["seq"] or "")
        ):
            filtered_records.append(record | {"flag": flag})
    table = pa.Table.from_pylist(
        filtered_records, pq.read_schema(f"{site}/alignments.parquet")
    )
    contigs = load_contig_sequences(site)
    pileups = defaultdict(list)
    variant_sites = []
    for base in run_sql(
        load_sql("matched_bases"),
        site,
        alignments=table.group_by(table.column_names).aggregate([]),
    ):
        offset = base["read_pos"] - 1
        if (
            base["is_whole"]
            and base["qual"][offset] >= chr(33 + 20)
            and base["seq"][offset].upper() in "ACGT"
        ):
            pileups[base["contig"], base["position"]].append(
                (base["run_id"], base["seq"][offset].upper())
            )
    for (contig, pos), pileup in pileups.items():
        ref, counts = contigs[contig][pos - 1], Counter(allele for _, allele in pileup)
        alt = max("ACGT".replace(ref, ""), key=lambda allele: counts[allele])
        if ref in "ACGT" and counts[alt] >= max(3, len(pileup) / 20):
            run_counts = len({run for run, _ in pileup}), len(
                {run for run, allele in pileup if allele == alt}
            )
            contig_genes = group_by_keys(stated("usable_genes", site), "contig")[contig]
            gene_count = sum(
                gene["start_pos"] <= pos <= gene["last_pos"] for gene in contig_genes
            )
            variant_sites.append(
                (
                    contig,
                    pos,
                    ref,
                    alt,
                    len(pileup),
                    counts[ref],
                    counts[alt],
                    *run_counts,
                    gene_count,
                )
            )
    return sorted(variant_sites, key=lambda row: (list(contigs).index(row[0]), row[1]))


def test_variant_sites_match_reference_pileup_and_are_written_sorted(
    spark, sample_site, out
):
    expected = reference_pileup(sample_site)
    assert expected and sorted(
        call_variant_sites(spark, sample_site, out).collect()
    ) == sorted(expected)
    snapshot_dir = Outputs(spark, out).snapshots("variants").current()
    part_files = sorted(Path(snapshot_dir, "sites").glob("part-*"))
    assert [
        tuple(row.values())
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ] == expected
    allele_totals_df = (
        spark.read.parquet(f"{snapshot_dir}/run_counts")
        .groupBy("contig", "pos")
        .sum("ref_count", "alt_count")
    )
    assert sorted(allele_totals_df.collect()) == sorted(
        (*variant[:2], *variant[5:7]) for variant in expected
    )


def test_gene_anomalies_combine_new_and_reused_alignments_idempotently(
    spark, odd_site, out
):
    actual = collect_rows(gene_anomalies_from_reads(spark, odd_site, out))
    store = Outputs(spark, out).alignments
    rows_by_source = group_by_keys(actual, "source")
    stored_alignments = store.records().toArrow()
    expected = run_sql(
        load_sql("gene_depth_anomalies"), odd_site, alignments=stored_alignments
    )
    assert_same_rows(select_columns(actual, *expected[0]), expected)
    columns = ("gene_id", "run_id", "mean_depth", "breadth")
    reused_runs = group_by_keys(rows_by_source["alignments"], "run_id")
    expected_coverage = [
        row for row in stated("gene_coverage", odd_site) if row["run_id"] in reused_runs
    ]
    assert_same_rows(
        select_columns(rows_by_source["alignments"], *columns),
        select_columns(expected_coverage, *columns),
    )
    invalid_run_ids = {
        run["run_id"]
        for run in stated("validate_run_reads", odd_site)
        if run["status"] != "ok"
    }
    assert (
        reused_runs
        and rows_by_source["reads"]
        and {row.run_id for row in Outputs(spark, out).failures().collect()}
        == invalid_run_ids
    )

    assert_same_rows(
        collect_rows(gene_anomalies_from_reads(spark, odd_site, out)), actual
    )
    assert len(list(Path(store.path, "batches").iterdir())) == 2


def test_trimming_matches_known_values_and_writes_kept_pairs_as_reusable_input(
    spark, tmp_path, out
):
    insert = "CT" * 20
    mates = {
        # From the 3' end, the cumulative quality deficits of the last four insert bases are 18, -2, 16 and 34.
        "both": (insert + "agatcggaagagTT", "I" * 36 + "##I#" + "I" * 14),
        "tie": (insert, "I" * 38 + "55"),
        "short": (insert[:29] + "G" * 12, "I" * 41),
    }
    rows = [
        ("run", name, n, *mate)
        for name, mate_1 in mates.items()
        for n, mate in ((1, mate_1), (2, mates["tie"]))
    ]
    trimmed_df = trim_read_pairs(
        spark, write_site(tmp_path / "site", raw_reads=rows), out
    )
    trim_stats = {
        row.read_name: (len(row.seq_1), *row[-3:]) for row in trimmed_df.collect()
    }
    assert trim_stats == {
        "both": (36, 14, 4, "kept"),
        "tie": (40, 0, 0, "kept"),
        "short": (29, 12, 0, "short"),
    }
    stored_pairs_df = pair_mates(
        spark, Outputs(spark, out).snapshots("trimmed").current()
    )
    assert dict(stored_pairs_df.select("read_name", "seq_1").collect()) == {
        "both": insert[:36],
        "tie": insert,
    }
