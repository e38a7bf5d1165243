"""A NumPy view of a batch of strings, for vectorised per-base operations."""

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

# Small enough for a slice's per-character arrays to fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 17

INVALID_BASE = 4
_BASE_CODES = np.full(256, INVALID_BASE, np.uint8)
_BASE_CODES[list(b"ACGT")] = _BASE_CODES[list(b"acgt")] = range(4)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch, pa.Table)


class CodePointArray(NamedTuple):
    """The concatenated code points of a batch of strings. Null strings are treated as empty."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def per_letter(self, string_values: np.ndarray) -> np.ndarray:
        """Repeat each string's value once per character."""
        return np.repeat(string_values, self.lengths)

    def offsets(self) -> np.ndarray:
        """Return each character's 0-based offset within its string."""
        return np.arange(len(self.codes)) - self.per_letter(self.starts)

    def sums(self, char_values: np.ndarray) -> np.ndarray:
        """Sum per-character values within each string."""
        totals = np.zeros(len(self.starts), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            char_values, self.starts[non_empty], dtype=np.int64
        )
        return totals

    def base_numbers(self) -> np.ndarray:
        """Encode A, C, G and T as 0 to 3 (case-insensitive), and any other character as ``INVALID_BASE``."""
        return _BASE_CODES.take(self.codes, mode="clip")


def to_code_point_array(strings: pa.Array) -> CodePointArray:
    """View an Arrow string array as code points. ASCII text is not copied."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    codes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if codes.max(initial=0) > 127:
        texts = [
            raw.decode(errors="replace")
            for raw in strings.cast(pa.large_binary()).to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return CodePointArray(codes, offsets[:-1], np.diff(offsets))


def slice_batch(batch: Batch, max_bytes: int = 1 << 22) -> Iterator[Batch]:
    """Split a batch into slices of roughly ``max_bytes`` so that per-character arrays stay small for long strings."""
    rows_per_slice = max(1, len(batch) * max_bytes // max(batch.nbytes, 1))
    for start in range(0, len(batch), rows_per_slice):
        yield batch.slice(start, rows_per_slice)
