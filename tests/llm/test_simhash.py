"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from readloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.brute_force import find_connected_components, group_by_keys
from tests.compare import collect_rows
from tests.llm.corpus import (
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
    split_words,
    words,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    doc_words = [word.lower() for word in split_words(text)]
    shingles = [
        b" ".join(doc_words[i : i + 4])
        for i in range(max(len(doc_words) - 3, bool(doc_words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return signed(
        int(
            "0"
            + "".join(
                "01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns
            ),
            2,
        )
    )


def brute_force_groups(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    return find_connected_components(
        fingerprints,
        lambda node: [
            other
            for other in fingerprints
            if ((node ^ other) % 2**64).bit_count() <= max_distance
        ],
    )


@pytest.mark.parametrize(
    "distance, part_size", [(4, 1024), (4, 16), (1, 1024), (7, 64)]
)
def test_clusters_match_brute_force_with_sparse_and_skewed_signatures(
    spark, distance, part_size
):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for n in range(500):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint,
            flip_random_bits(base_fingerprint, distance + n % 2),
            flip_random_bits(2**64 - 1, rng.randint(2, distance + 3)),
        }
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual = group_by_keys(
        collect_rows(cluster_fingerprints(fingerprints_df, distance, part_size)),
        "component",
    ).values()
    expected = [
        sorted(group)
        for group in brute_force_groups(fingerprints, distance)
        if len(group) > 1
    ]
    assert sorted(
        sorted(row["fingerprint"] for row in group) for group in actual
    ) == sorted(expected)


@pytest.fixture(scope="module")
def grouped_rows():
    """Return ``(doc_id, text, fingerprint, group)`` rows for edge cases, many duplicates and a chain of small edits."""
    duplicate_text = generate_text("copy", 60)
    edited_words = words(0, 1500)
    rows = edge_case_rows() + [
        (n, duplicate_text.upper() if n % 2 else duplicate_text) for n in range(40)
    ]
    for n in range(60):
        edited_words[n * 25] = "changed"
        rows.append((200 - n, " ".join(edited_words)))
    rows = [
        (*row, reference_simhash(row[1]))
        for row in [*rows, (None, generate_text("nameless", 30))]
    ]
    group_keys = {}
    for group in brute_force_groups({row[2] for row in rows}, 4):
        doc_ids = [
            doc_id
            for doc_id, _, fingerprint in rows
            if fingerprint in group and doc_id is not None
        ]
        group_keys |= dict.fromkeys(group, (min(doc_ids, default=None), min(group)))
    return [(*row, group_keys[row[2]]) for row in rows]


def test_assigns_fingerprint_and_min_doc_id_of_connected_component(spark, grouped_rows):
    actual_df = find_near_duplicate_groups(create_corpus_df(spark, grouped_rows))
    assert row_multiset(actual_df) == row_multiset(
        (doc_id, fingerprint, group[0])
        for doc_id, _, fingerprint, group in grouped_rows
    )
    assert (
        len({row[3] for row in grouped_rows})
        < len({row[2] for row in grouped_rows}) - 10
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, grouped_rows
):
    docs_df = create_corpus_df(spark, grouped_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = {row[:2]: row[3] for row in grouped_rows}
    actual = [(row.doc_id, groups[row[:2]]) for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs_df.columns and row_multiset(
        actual
    ) == row_multiset((group[0], group) for group in set(groups.values()))


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
