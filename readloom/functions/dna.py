"""Expressions over base sequences and their quality strings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, lit, replace, reverse, translate
from pyspark.sql.types import DoubleType, LongType

from readloom.functions.kmers import pack_windows
from readloom.functions.letters import (
    MAX_SLICE_BYTES,
    CodePointArray,
    to_code_point_array,
    slice_batch,
)

PHRED_OFFSET = 33


def reverse_complement(seq: Column | str) -> Column:
    """Return the reverse complement of an upper-case sequence. Only A, C, G and T are complemented."""
    return reverse(translate(seq, "ACGT", "TGCA"))


def count_letters(seq: Column | str, letters: str) -> Column:
    """Count the characters of ``seq`` that are in ``letters`` (case-sensitive)."""
    remaining = seq
    for letter in letters:
        remaining = replace(remaining, lit(letter))
    return length(seq) - length(remaining)


def tandem_repeat_fraction(seq: str, k: int = 12) -> Column:
    """Return the fraction of a sequence's non-overlapping k-mers that recur within it, as in a tandem repeat.

    Non-ACGT characters are treated as A.
    """

    def compute_fractions(chars: CodePointArray) -> np.ndarray:
        row_indices = chars.per_letter(np.arange(len(chars.lengths)))
        offsets = chars.offsets()
        bases = np.concatenate((chars.base_numbers(), np.zeros(k, np.uint8)))
        kmer_keys = (row_indices << 2 * k) | pack_windows(bases & 3, k)[:-1]
        in_bounds = offsets <= chars.per_letter(chars.lengths - k)
        sorted_keys = np.append(np.sort(kmer_keys[in_bounds]), -1)
        tile_starts = np.flatnonzero(in_bounds & (offsets % k == 0))
        is_repeated = (
            sorted_keys[np.searchsorted(sorted_keys[:-1], kmer_keys[tile_starts]) + 1]
            == kmer_keys[tile_starts]
        )
        return np.bincount(
            row_indices[tile_starts], is_repeated, len(chars.lengths)
        ) / np.maximum(chars.lengths // k, 1)

    @arrow_udf(DoubleType())
    def repeat_fraction_udf(strings: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_fractions(to_code_point_array(chunk))
                    for chunk in slice_batch(strings, MAX_SLICE_BYTES)
                ]
            )
        )

    return repeat_fraction_udf(seq)


@arrow_udf(LongType())
def quality_sum(qual: pa.Array) -> pa.Array:
    """Sum the Phred scores in a quality string. Return 0 for null."""
    chars = to_code_point_array(qual)
    return pa.array(chars.sums(chars.codes) - PHRED_OFFSET * chars.lengths)


def count_quality_at_least(qual: Column | str, min_quality: int) -> Column:
    """Count the bases with a Phred score of at least ``min_quality``. Return 0 for null."""

    @arrow_udf(LongType())
    def count_passing_bases(strings: pa.Array) -> pa.Array:
        chars = to_code_point_array(strings)
        return pa.array(chars.sums(chars.codes >= min_quality + PHRED_OFFSET))

    return count_passing_bases(qual)
