"""Tests that compare matching runs of consecutive seeds with per-seed matching, using synthetic sequences."""

from collections import defaultdict

from readloom import execution
from readloom.operators.seeding import (
    MAX_OCCURRENCES,
    distinct_sequences,
    find_candidates,
    explode_seed_positions,
)
from readloom.plans.genome import PreparedGenome, load_indexed_genome, seed_index
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site
from tests.odd_site import (
    bases,
    fasta_lines,
    mutate_bases,
    add_line_numbers,
    other_strand,
    write_site,
)
from tests.traffic import measure_shuffle_bytes


def build_search_inputs(
    spark, directory, contigs: dict[str, str], reads: list[str]
) -> tuple:
    """Return the materialised distinct read sequences, the genome and its seed index."""
    site = Site(
        spark,
        write_site(directory, genome_lines=add_line_numbers(fasta_lines(contigs))),
    )
    return distinct_sequences(
        spark.createDataFrame(zip(reads), "seq string")
    ), *load_indexed_genome(site)


def test_candidates_match_brute_force_near_repeats_gaps_and_tile_boundaries(
    spark, tmp_path
):
    unique = bases("unique", 2_100)
    repeat = bases("repeat", 31)
    contigs = {
        "a": unique[:990] + "AC" * 600 + unique[990:] + "N" + repeat * 40,
        "b": other_strand(repeat) + "T" * 90,
    }
    reads = [
        seq[start : start + 19 + start % 120]
        for seq in contigs.values()
        for start in range(0, len(seq), 23)
    ]
    reads += [
        *map(other_strand, reads),
        mutate_bases(unique[:700], 30, 49, 400),
        "A" * 60,
    ]
    loci_by_kmer = defaultdict(list)
    offsets_by_candidate = defaultdict(list)
    for contig_id, seq in enumerate(contigs.values()):
        for start in range(len(seq) - 18):
            loci_by_kmer[seq[start : start + 19]].append((contig_id, start + 1))
    seeds = {
        kmer: loci
        for kmer, loci in loci_by_kmer.items()
        if "N" not in kmer and len(loci) <= MAX_OCCURRENCES
    }
    for read in set(reads):
        for is_reverse, oriented_seq in ((False, read), (True, other_strand(read))):
            for start in range(len(read) - 18):
                for contig_id, pos in seeds.get(oriented_seq[start : start + 19], []):
                    offsets_by_candidate[
                        read, is_reverse, contig_id, pos - start
                    ].append(start + 1)

    sequences_df, _, index = build_search_inputs(spark, tmp_path, contigs, reads)
    columns = (
        "seq",
        "reverse",
        "contig_id",
        "diagonal",
        "seeds",
        "first_offset",
        "last_offset",
    )
    actual = (
        find_candidates(sequences_df, index)
        .join(sequences_df, "seq_id")
        .select(*columns)
        .collect()
    )
    assert sorted(actual) == sorted(
        (*key, len(offsets), min(offsets), max(offsets))
        for key, offsets in offsets_by_candidate.items()
    )


def test_find_candidates_shuffles_under_four_bytes_per_seed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    contig, num_reads = bases("deep", 20_150), 20_000
    sequences_df, _, index = build_search_inputs(
        spark, tmp_path, {"c": contig}, [contig[n : n + 150] for n in range(num_reads)]
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_candidates(sequences_df, index).collect()
    )
    assert sorted((row.diagonal, row.seeds) for row in actual) == [
        (n + 1, 132) for n in range(num_reads)
    ]
    assert 0 < shuffle_bytes < 4 * 132 * num_reads


def test_index_in_legacy_per_seed_format_is_rebuilt(spark, tmp_path, out):
    site = write_site(
        tmp_path,
        genome_lines=add_line_numbers(fasta_lines({"c": bases("earlier", 300)})),
    )
    genome = PreparedGenome(Site(spark, site), Outputs(spark, out))
    genome._store("seeds").write(explode_seed_positions(genome.seeds))
    assert sorted(row.pos for row in seed_index(spark, site, out).collect()) == list(
        range(1, 283)
    )


def test_sequence_deduplication_shuffles_under_three_bits_per_base(spark):
    seqs = [bases(f"read{n}", 150) for n in range(10_000)]
    reads_df = spark.createDataFrame(
        zip([*seqs, *seqs[:5] * 2_000, "ACGT", None]), "seq string"
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: distinct_sequences(reads_df).collect()
    )
    assert sorted(row.seq for row in actual) == sorted(seqs) and len(
        {row.seq_id for row in actual}
    ) == len(seqs)
    assert 0 < 8 * shuffle_bytes < 3 * 150 * len(seqs)
