"""Tests for the shuffle volume of the run-by-gene table, using synthetic records."""

from readloom.plans.variation import gene_anomalies_from_reads
from tests.odd_site import (
    bases,
    fasta_lines,
    add_line_numbers,
    simulate_read_pair,
    write_site,
)
from tests.traffic import measure_shuffle_bytes


def test_adding_labels_does_not_reshuffle_result(spark, tmp_path, out):
    contig = bases("genes", 2_100)
    num_runs = 100
    num_genes = 2_000
    mates = list(enumerate(simulate_read_pair(contig, 1, 60, 40), 1))
    site = write_site(
        tmp_path,
        genome_lines=add_line_numbers(fasta_lines({"c": contig})),
        raw_reads=[
            (f"run{n}", "pair", mate, seq, "I" * 40)
            for n in range(num_runs)
            for mate, seq in mates
        ],
        gene_models=[
            (n, f"gene{n}", "c", n + 55, n + 60, "+") for n in range(num_genes)
        ],
    )
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: gene_anomalies_from_reads(spark, site, out)
    )
    assert (
        result_df.count() == num_runs * num_genes
        and result_df.filter("breadth > 0").count() == 6 * num_runs
    )
    # Coverage and counts each shuffle their (run, gene) values once.
    assert 0 < shuffle_bytes < 2 * 11 * num_runs * num_genes
