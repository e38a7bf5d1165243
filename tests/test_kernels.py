"""Tests that compare the NumPy kernels with character-by-character reference implementations."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readloom.functions.dna import tandem_repeat_fraction
from readloom.functions.kmers import NO_KMER, encode_kmers
from readloom.functions.letters import to_code_point_array, slice_batch
from tests.odd_site import bases, other_strand

GENOME = bases("kernel", 700)


def reference_alignment_score(read: str, window: str) -> int:
    prev_row = [0] * (len(window) + 1)
    ins_scores = [-99] * (len(window) + 1)
    best = 0
    for a in read:
        row, del_score = [0], -99
        for j, b in enumerate(window, start=1):
            ins_scores[j], del_score = max(ins_scores[j] - 1, prev_row[j] - 7), max(
                del_score - 1, row[-1] - 7
            )
            row.append(
                max(
                    0,
                    prev_row[j - 1] + (1 if a == b and a in "ACGT" else -4),
                    ins_scores[j],
                    del_score,
                )
            )
        prev_row, best = row, max(best, *row)
    return best


@st.composite
def reads_in_windows(draw):
    """Generate a possibly low-complexity reference window and a read derived from it with random indels."""
    alphabet = draw(st.sampled_from(["ACGT", "ACAC", "AAAC"]))
    window = bases(draw(st.integers()), draw(st.integers(0, 160))).translate(
        str.maketrans("ACGT", alphabet)
    )
    read, pos = "", 0
    segments = st.tuples(
        st.integers(0, 9), st.integers(5, 50), st.text("ACGTNé", max_size=4)
    )
    for del_len, match_len, insertion in draw(st.lists(segments)):
        read = read + window[pos + del_len : pos + del_len + match_len] + insertion
        pos = pos + del_len + match_len
    return read, window


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ACGTACGTacgtNé", max_size=80)),
    st.sampled_from([1, 3, 4, 19, 31]),
)
def test_encode_kmers_returns_canonical_kmer_codes(sequences, k):
    expected = []
    for seq in (seq.upper() for seq in sequences if seq):
        for kmer in (seq[pos : pos + k] for pos in range(len(seq))):
            canonical = min(kmer, other_strand(kmer))
            is_valid = len(kmer) == k and set(kmer) <= set("ACGT")
            digits = canonical.translate(str.maketrans("ACGT", "0123"))
            expected.append(
                2 * int(digits, 4) + (canonical != kmer) if is_valid else NO_KMER
            )
    assert (
        encode_kmers(to_code_point_array(pa.array(sequences, pa.string())), k).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=12)))
def test_batch_slices_preserve_code_points(texts):
    arrays = [
        to_code_point_array(chunk)
        for chunk in slice_batch(pa.array(texts, pa.string()), max_bytes=20)
    ]
    sums = [total for array in arrays for total in array.sums(array.codes).tolist()]
    assert sums == [sum(map(ord, text or "")) for text in texts]


def test_tandem_repeat_fraction_counts_repeated_kmers(spark):
    sequences = [None, "", "ACGT", "A" * 12, "A" * 13, "N" * 40]
    sequences += [
        bases(n, n % 70) + bases(-n, 1 + n % 20) * (n % 7) for n in range(3_000)
    ]
    df = spark.createDataFrame(pa.table({"seq": sequences})).coalesce(1)
    for seq, fraction in df.select("seq", tandem_repeat_fraction("seq")).collect():
        kmers = [seq[pos : pos + 12] for pos in range(0, len(seq or "") - 11, 12)]
        assert fraction == sum(
            seq.find(kmer) != seq.rfind(kmer) for kmer in kmers
        ) / max(len(kmers), 1)
