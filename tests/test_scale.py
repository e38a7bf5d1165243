"""Tests that query plans for large inputs give the same results, and that scans prune columns and push down filters."""

import re

import pytest

from readloom import execution
from readloom.cli import discover_jobs
from readloom.operators import skew
from readloom.operators.run_content import kmer_histogram
from readloom.plans.genome import load_genome, load_indexed_genome
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site
from tests.brute_force import stated
from tests.compare import assert_same_rows, collect_rows
from tests.odd_site import bases

JOBS = discover_jobs()


@pytest.fixture
def nothing_is_small(spark, monkeypatch, uncoalesced):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "kmer_spectrum",
        "qc_overrepresented",
        "store_sorted_alignments",
        "write_alignment_reports",
        "mismatch_by_cycle",
        "gene_coverage",
        "run_metric_outliers",
    ],
)
def test_jobs_match_reference_with_broadcast_disabled(
    spark, odd_site, nothing_is_small, capsys, name
):
    actual_df = JOBS[name](spark, odd_site)
    assert_same_rows(collect_rows(actual_df), stated(name, odd_site))
    assert "Broadcast" not in get_query_plan(actual_df, capsys)


def test_join_does_not_shuffle_bucketed_index(
    spark, odd_site, out, nothing_is_small, capsys
):
    site = Site(spark, odd_site)
    load_indexed_genome(site, out)
    _, index = load_indexed_genome(site, out)
    plan = get_query_plan(index.matches(site.table("raw_reads").select("seq")), capsys)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and len(re.findall(r"\) Exchange", plan)) == 1
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, if(id % 3 = 0, NULL, id)) AS key"
    )
    lookup_df = spark.range(0, 60_000, 5).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "left")
    assert (
        joined_df.exceptAll(skewed_df.join(lookup_df, "key", "left")).isEmpty()
        and joined_df.count() == 60_000
    )
    assert (
        joined_df.selectExpr("key", "spark_partition_id() AS task")
        .filter("key = 0")
        .distinct()
        .count()
        >= 4
    )


def test_kmer_histogram_matches_reference_with_many_buckets(spark, odd_site):
    reads_df = Site(spark, odd_site).table("raw_reads").repartition(3)
    assert_same_rows(
        collect_rows(kmer_histogram(reads_df, bucket_bases=300)),
        stated("kmer_spectrum", odd_site),
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("flag_counts", {"seq", "qual", "cigar", "read_name"}),
        ("insert_size_stats", {"seq", "qual", "cigar", "read_name"}),
        ("contig_coverage", {"seq", "qual", "read_name"}),
        ("fetch_gene_regions", {"seq", "qual"}),
        ("qc_base_quality", {"read_name"}),
        ("run_stage_plan", {"body", "zip_bytes"}),
    ],
)
def test_unused_wide_columns_are_pruned(spark, odd_site, capsys, name, unread):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(JOBS[name](spark, odd_site), capsys)
    )
    assert schemas and unread.isdisjoint(re.findall(r"(\w+):", ",".join(schemas)))


def test_region_query_uses_partition_pruning_and_predicate_pushdown(
    spark, odd_site, out, capsys
):
    site = Site(spark, odd_site)
    store = Outputs(spark, out).alignments
    alignments_df = site.table("alignments")
    store.write(alignments_df, site.runs_of(alignments_df), load_genome(site).contigs)
    plan = get_query_plan(store.region("mapped", "chrA", 100, 200), capsys)
    assert re.search(r"PartitionFilters: .*run#\d+ = mapped", plan)
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(contig,chrA)",
            "LessThanOrEqual(pos,200)",
            "(end_pos,100)",
        )
    )
