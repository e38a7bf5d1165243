"""K-mers packed into one bigint, two bits per base, so that they shuffle and join cheaply.

Only the canonical form (the lesser of a k-mer and its reverse complement) is stored, with a ``flipped`` flag
that is set when the sequence contained the non-canonical form. One row therefore represents both strands.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    lpad,
    posexplode_outer,
    reverse,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from readloom.functions.letters import (
    MAX_SLICE_BYTES,
    INVALID_BASE,
    CodePointArray,
    to_code_point_array,
    slice_batch,
)

SEED_LENGTH = 19
MAX_KMER_LENGTH = 31
NO_KMER = -1


def pack_windows(bases: np.ndarray, k: int) -> np.ndarray:
    """Pack each sliding window of ``k`` two-bit values into an integer, doubling the packed width at each step."""
    packed, width = bases, 1
    while width < k:
        step = min(width, k - width)
        width += step
        packed = packed.astype(np.min_scalar_type(4**width - 1), copy=False)
        packed = (packed[:-step] << 2 * step) | packed[step:]
    return packed.astype(np.int64)


def encode_kmers(chars: CodePointArray, k: int) -> np.ndarray:
    """Encode the k-mer starting at each position as ``2 * canonical + flipped``, or ``NO_KMER`` if it is invalid."""
    bases = np.concatenate((chars.base_numbers(), np.full(k, INVALID_BASE, np.uint8)))
    forward = pack_windows(bases & 3, k)[:-1]
    revcomp = pack_windows(~bases[::-1] & 3, k)[:0:-1]
    codes = np.minimum(2 * forward, 2 * revcomp + 1)
    invalid_cumsum = np.cumsum(
        np.concatenate(([False], bases[:-1] == INVALID_BASE)), dtype=np.int32
    )
    out_of_bounds = chars.offsets() > chars.per_letter(chars.lengths - k)
    codes[(invalid_cumsum[k:] != invalid_cumsum[:-k]) | out_of_bounds] = NO_KMER
    return codes


def explode_kmers(df: DataFrame, k: int = SEED_LENGTH, step: int = 1) -> DataFrame:
    """Explode ``seq`` into one row per ACGT-only k-mer, replacing it with ``offset``, ``kmer`` and ``flipped``.

    Offsets are 1-based, and k-mers start every ``step`` bases.
    """
    if not 1 <= k <= MAX_KMER_LENGTH:
        raise ValueError(f"k must be from 1 to {MAX_KMER_LENGTH}, not {k}")

    def encode_chunk(strings: pa.Array) -> pa.Array:
        chars = to_code_point_array(strings)
        counts = np.maximum((chars.lengths - k) // step + 1, 0)
        list_offsets = np.concatenate(([0], np.cumsum(counts)))
        positions = step * np.arange(list_offsets[-1]) + np.repeat(
            chars.starts - step * list_offsets[:-1], counts
        )
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), encode_kmers(chars, k)[positions]
        )

    @arrow_udf(ArrayType(LongType()))
    def packed_kmers(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in slice_batch(strings, MAX_SLICE_BYTES)]
        )

    passthrough_cols = [name for name in df.columns if name != "seq"]
    # Use posexplode_outer so that the optimizer does not infer a non-empty filter and evaluate the UDF twice.
    return (
        df.select(
            *passthrough_cols,
            posexplode_outer(packed_kmers("seq")).alias("kmer_no", "code"),
        )
        .filter(f"code != {NO_KMER}")
        .selectExpr(
            *passthrough_cols,
            f"1 + {step} * kmer_no AS offset",
            "shiftright(code, 1) AS kmer",
            "code & 1 = 1 AS flipped",
        )
    )


def decode_kmer(kmer: Column | str, flipped: Column, k: int = SEED_LENGTH) -> Column:
    """Decode a packed k-mer to its base sequence, reverse-complemented where ``flipped`` is true."""
    digits = lpad(conv(kmer, 10, 4), k, "0")
    revcomp = translate(reverse(digits), "0123", "TGCA")
    return when(flipped, revcomp).otherwise(translate(digits, "0123", "ACGT"))
