"""Super-k-mers: consecutive seed k-mers that share a minimizer, packed into one bigint.

A k-mer's minimizer is the minimum hash of its m-mers on both strands (Roberts et al. 2004). Identical k-mers have
the same minimizer, so partitioning super-k-mers by it co-locates all copies of a k-mer using a sixth of the rows.
"""

import numpy as np
import pyarrow as pa

from readloom.functions.hashing import mix64
from readloom.functions.kmers import NO_KMER, SEED_LENGTH, encode_kmers, pack_windows
from readloom.functions.letters import CodePointArray

_MINIMIZER_LENGTH = 8
_MMERS_PER_KMER = SEED_LENGTH - _MINIMIZER_LENGTH + 1
MAX_SUPERKMER_LENGTH = SEED_LENGTH + _MMERS_PER_KMER - 1
_MMER_HASHES = (
    mix64(np.arange(1, 4**_MINIMIZER_LENGTH + 1, dtype=np.uint64)) >> np.uint64(48)
).astype(np.uint16)
_REVERSE_COMPLEMENT_TABLE = sum(
    (~np.arange(256) >> 2 * n & 3) << 6 - 2 * n for n in range(4)
).astype(np.uint8)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the sizes of contiguous groups into each element's group index and its offset within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def _find_label_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal labels, excluding runs of ``NO_KMER``."""
    starts = np.flatnonzero(np.diff(labels, prepend=NO_KMER))
    lengths = np.diff(starts, append=len(labels))
    is_valid = labels[starts] != NO_KMER
    return starts[is_valid], lengths[is_valid]


def split_superkmers(
    chars: CodePointArray,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Split sequences into super-k-mers and return their row indices, 0-based offsets and columns.

    The columns are ``minimizer``, ``kmers`` (the k-mer count) and ``letters`` (the packed bases).
    Every ACGT-only k-mer belongs to exactly one super-k-mer.
    """
    num_chars = len(chars.codes)
    bases = np.concatenate(
        (chars.base_numbers() & 3, np.zeros(MAX_SUPERKMER_LENGTH, np.uint8))
    )
    hashes = _MMER_HASHES[
        np.minimum(
            pack_windows(bases, _MINIMIZER_LENGTH),
            pack_windows(3 - bases[::-1], _MINIMIZER_LENGTH)[::-1],
        )
    ]
    minimizers = np.minimum.reduce(
        [hashes[n : n + num_chars] for n in range(_MMERS_PER_KMER)]
    ).astype(np.int32)
    starts, lengths = _find_label_runs(
        np.where(encode_kmers(chars, SEED_LENGTH) == NO_KMER, NO_KMER, minimizers)
    )
    # Split long runs: in a tandem repeat, one minimizer can span more bases than fit in a bigint.
    run_indices, chunk_indices = expand_counts(-(-lengths // _MMERS_PER_KMER))
    starts = starts[run_indices] + chunk_indices * _MMERS_PER_KMER
    kmer_counts = np.minimum(
        lengths[run_indices] - chunk_indices * _MMERS_PER_KMER, _MMERS_PER_KMER
    )
    packed = pack_windows(bases, MAX_SUPERKMER_LENGTH)[starts] >> 2 * (
        _MMERS_PER_KMER - kmer_counts
    )
    row_indices = np.searchsorted(chars.starts, starts, "right") - 1
    superkmers = {
        "minimizer": minimizers[starts],
        "kmers": kmer_counts.astype(np.int32),
        "letters": packed,
    }
    return row_indices, starts - chars.starts[row_indices], superkmers


def expand_superkmers(
    superkmers: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand super-k-mers into each k-mer's source row index, 0-based offset and ``2 * canonical + flipped`` code."""
    packed = superkmers["letters"].to_numpy()
    kmer_counts = superkmers["kmers"].to_numpy()
    packed_revcomp = (
        _REVERSE_COMPLEMENT_TABLE[packed.view(np.uint8)].view(np.int64).byteswap()
    )
    row_indices, offsets = expand_counts(kmer_counts)
    shift = 2 * (kmer_counts[row_indices] - 1 - offsets)
    mask = 4**SEED_LENGTH - 1
    forward = (packed[row_indices] >> shift) & mask
    revcomp = (packed_revcomp[row_indices] >> 64 - 2 * SEED_LENGTH - shift) & mask
    return row_indices, offsets, np.minimum(2 * forward, 2 * revcomp + 1)


def remove_kmers(
    superkmers: pa.Table, excluded_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Remove the given k-mers and return the remaining super-k-mers in the format of :func:`split_superkmers`."""
    row_indices, offsets, codes = expand_superkmers(superkmers)
    starts, kmer_counts = _find_label_runs(
        np.where(np.isin(codes, excluded_codes), NO_KMER, row_indices)
    )
    row_indices, offsets = row_indices[starts], offsets[starts]
    minimizers, original_counts, packed = (
        superkmers[name].to_numpy()[row_indices]
        for name in ("minimizer", "kmers", "letters")
    )
    packed = (packed >> 2 * (original_counts - offsets - kmer_counts)) & (
        4 ** (kmer_counts + SEED_LENGTH - 1) - 1
    )
    return (
        row_indices,
        offsets,
        {
            "minimizer": minimizers,
            "kmers": kmer_counts.astype(np.int32),
            "letters": packed,
        },
    )
