"""Tests for reuse and invalidation of the prepared genome stored in an output root. All sequences are synthetic."""

import pytest

from readloom.cli import discover_jobs
from readloom.plans.alignments import contig_counts, mismatch_by_cycle
from readloom.plans.coverage import contig_coverage
from readloom.plans.genome import PreparedGenome, prepare_genome
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site
from tests.brute_force import stated
from tests.compare import assert_same_rows, collect_rows
from tests.odd_site import bases

CONTIG = bases("reused", 1_000)


@pytest.mark.parametrize("as_table", [False, True])
def test_prepared_genome_is_rebuilt_after_in_place_masking(
    spark, tmp_path, out, as_table
):
    for seq in ("ACGTACGT", "ACNNNNGT"):
        if as_table:
            lines_df = spark.createDataFrame(
                [(1, ">c"), (2, seq)], "line_no bigint, line string"
            )
            lines_df.write.parquet(
                str(tmp_path / "genome_lines.parquet"), mode="overwrite"
            )
        else:
            (tmp_path / "genome.fa").write_text(f">c\n{seq}\n")
        genome = PreparedGenome(Site(spark, str(tmp_path)), Outputs(spark, out)).genome
        assert [tile.seq for tile in genome.tiles.collect()] == [seq]


@pytest.fixture(scope="module")
def root_with_genome(spark, odd_site, tmp_path_factory):
    site = Site(spark, odd_site)
    out = str(tmp_path_factory.mktemp("root"))
    empty_df = site.table("alignments").limit(0)
    PreparedGenome(site, Outputs(spark, out)).commit_alignments(
        empty_df, site.runs_of(empty_df)
    )
    return out


@pytest.mark.parametrize(
    "name",
    [
        "audit_alignments",
        "coverage_gaps",
        "coverage_windows",
        "depth_histogram",
        "gc_bias",
    ],
)
def test_stored_and_parsed_genomes_give_same_results(
    spark, odd_site, root_with_genome, name
):
    assert_same_rows(
        collect_rows(discover_jobs()[name](spark, odd_site, root_with_genome)),
        stated(name, odd_site),
    )
