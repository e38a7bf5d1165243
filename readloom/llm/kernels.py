"""NumPy views over Arrow text batches, processed in small chunks to bound Python worker memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from readloom.functions.hashing import mix64

CHUNK_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary array. The array must not contain nulls."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and row offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of roughly ``chunk_bytes`` each. Rows are never split."""
    if len(values):
        chunk_starts = find_run_starts(
            to_byte_buffer(values)[1][:-1] // chunk_bytes
        ).tolist()
        yield from map(slice, chunk_starts, [*chunk_starts[1:], len(values)])


def chunked_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to each chunk of a non-null string or binary column."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch, chunk_bytes):
                yield kernel(batch[row_slice])

    return arrow_udf(apply_in_chunks, result_type)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated texts and the offset of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character through ``func``, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return lookup_table[code_points]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def repeat_range_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the id of the source range for each index produced by :func:`concat_ranges`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorized function that computes the 64-bit hash of each span ``values[start:stop]`` in O(1)."""
    powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return lambda starts, stops: mix64(
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    )
