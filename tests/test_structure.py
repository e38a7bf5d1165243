"""Tests for connected components and the plans that use them: repeat families and discordant pair clusters."""

import random
from collections import defaultdict

import pytest

from readloom.operators.components import connected_components
from readloom.plans.alignments import discordant_pair_clusters
from readloom.plans.genome import repeat_families
from tests.brute_force import (
    canonical_kmers,
    find_connected_components,
    load_contig_sequences,
    group_by_keys,
    stated,
)
from tests.compare import collect_rows
from tests.odd_site import write_site


@pytest.mark.parametrize("edges_per_task", [40, 200, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(1, 200)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    labels = collect_rows(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), edges_per_task
        )
    )
    actual = [
        sorted(row["node"] for row in members)
        for members in group_by_keys(labels, "component").values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, find_connected_components(neighbours, neighbours.get))
    )


def test_repeat_families(spark, site):
    contigs = load_contig_sequences(site)
    windows_by_kmer = defaultdict(set)
    kmers_by_window = {}
    for contig_id, (contig, seq) in enumerate(contigs.items()):
        for start in range(0, len(seq), 100):
            window = (contig_id, start + 1, contig)
            kmers_by_window[window] = set(canonical_kmers(seq[start : start + 130], 31))
            for kmer in kmers_by_window[window]:
                windows_by_kmer[kmer].add(window)
    families = find_connected_components(
        kmers_by_window,
        lambda window: set().union(
            *(windows_by_kmer[kmer] for kmer in kmers_by_window[window])
        ),
    )
    expected = [
        (contig, start, min(family)[2], min(family)[1], len(family))
        for family in families
        for _, start, contig in family
        if len(family) > 1
    ]
    assert expected and sorted(repeat_families(spark, site).collect()) == sorted(
        expected
    )


def assert_clusters_match_brute_force(spark, site):
    discordant_pairs = []
    for pair in stated("aligned_pairs", site):
        a, b = sorted((pair[side]["contig"], pair[side]["pos"]) for side in "ab")
        if a[0] != b[0] or b[1] - a[1] > 1000:
            discordant_pairs.append(
                ((a[0], b[0]), a[1], b[1], pair["run_id"], pair["read_name"])
            )

    def find_neighbours(p):
        return [
            q
            for q in discordant_pairs
            if p[0] == q[0] and abs(p[1] - q[1]) <= 500 and abs(p[2] - q[2]) <= 500
        ]

    expected = []
    for cluster in find_connected_components(discordant_pairs, find_neighbours):
        contigs, a, b, run_ids, _ = zip(*cluster)
        expected.append(
            (
                contigs[0][0],
                min(a),
                max(a),
                contigs[0][1],
                min(b),
                max(b),
                len(cluster),
                len(set(run_ids)),
            )
        )
    assert expected and sorted(
        discordant_pair_clusters(spark, site).collect()
    ) == sorted(expected)


def test_discordant_clusters(spark, site):
    assert_clusters_match_brute_force(spark, site)


def test_discordant_cluster_distance_threshold_is_inclusive_in_all_directions(
    spark, tmp_path
):
    rng, records = random.Random(1), []
    for n in range(500):
        for flag, contig in ((65, "a"), (129, "b")):
            pos = 250 * rng.randrange(1, 75) + rng.randrange(2)
            records.append(
                (
                    f"run{n % 4}",
                    f"p{n}",
                    flag,
                    contig,
                    pos,
                    60,
                    "5M",
                    None,
                    None,
                    0,
                    None,
                    None,
                )
            )
    assert_clusters_match_brute_force(spark, write_site(tmp_path, alignments=records))
