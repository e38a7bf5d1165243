"""Scale test on many synthetic low-coverage runs, whose run-by-window matrix is far larger than the input."""

from readloom.plans.coverage import gene_copy_number_model
from tests.odd_site import bases, fasta_lines, add_line_numbers, write_site
from tests.traffic import measure_shuffle_bytes


def test_empty_windows_are_not_shuffled(spark, tmp_path):
    num_runs, num_genes = 60, 300
    site = write_site(
        tmp_path,
        genome_lines=add_line_numbers(fasta_lines({"c": bases("shallow", 40_000)})),
        gene_models=[
            (n, "gene", "c", 2_000 + 100 * n, 2_050 + 101 * n, "+")
            for n in range(num_genes)
        ],
        alignments=[
            (
                f"run{run}",
                "r",
                0,
                "c",
                2_000 + 490 * n,
                60,
                "50M",
                None,
                None,
                0,
                None,
                None,
            )
            for run in range(num_runs)
            for n in range(run + 1)
        ],
    )
    calls, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: gene_copy_number_model(spark, site).collect()
    )
    assert (
        len({(call.gene_id, call.run_id) for call in calls})
        == len(calls)
        == num_runs * num_genes
    )
    assert [call.observed for call in calls if call.gene_id == 0] == [1] * num_runs
    assert 0 < shuffle_bytes < 120 * len(calls)
