"""Read text files as fixed-size groups of lines, reporting corrupt files as error rows instead of raising.

Spark's text source fails the whole job on one truncated download, and needs a shuffle to assemble multi-line records.
This reader splits each file into byte ranges and counts their newlines first. The counts determine which groups start
in each split, and each split reads only those groups. Only files in the given listing are opened.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readloom.execution import checkpoint, get_shuffle_partitions
from readloom.paths import resolve_filesystem

SPLIT_BYTES = 128 << 20
_BLOCK_BYTES = 1 << 20
_GROUPS_AT_ONCE = 4096
_UNREADABLE = (OSError, EOFError, zlib.error)
_GROUPS = pa.schema(
    {
        "file_name": pa.string(),
        "group_no": pa.int64(),
        "text": pa.binary(),
        "error": pa.string(),
    }
)


def _count_newlines_in_range(uri: str, start: int, stop: int) -> int | None:
    try:
        filesystem, location = resolve_filesystem(uri)
        with filesystem.open_input_file(location) as file:
            block_offsets = range(start, stop, _BLOCK_BYTES)
            return sum(
                file.read_at(min(_BLOCK_BYTES, stop - offset), offset).count(b"\n")
                for offset in block_offsets
            )
    except _UNREADABLE:
        return None


def _count_newlines_per_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            (
                0
                if s["is_last"]
                else _count_newlines_in_range(s["uris"][0], s["start"], s["stop"])
            )
            for s in batch.to_pylist()
        ]
        yield batch.append_column("line_ends", pa.array(counts, pa.int64()))


def _lines(uri: str, start: int = 0) -> Iterator[bytes]:
    filesystem, location = resolve_filesystem(uri)
    with filesystem.open_input_file(location) as file:
        file.seek(start)
        yield from io.BufferedReader(
            gzip.GzipFile(fileobj=file) if uri.endswith(".gz") else file, _BLOCK_BYTES
        )


def _read_split(split: dict, size: int) -> Iterator[pa.RecordBatch]:
    """Yield the groups that start right after a newline in this split. A file's first split also yields its first group."""
    group_offset = 0 if split["is_first"] else split["before"] // size + 1
    stop_line = (
        None
        if split["is_last"]
        else ((split["before"] + split["line_ends"]) // size + 1) * size
        - split["before"]
    )
    current_uri, *next_uris = split["uris"]
    lines = islice(
        chain(_lines(current_uri, split["start"]), *map(_lines, next_uris)),
        group_offset * size - split["before"],
        stop_line,
    )
    for texts in batched(map(b"".join, batched(lines, size)), _GROUPS_AT_ONCE):
        group_numbers = range(group_offset + 1, group_offset + 1 + len(texts))
        group_offset = group_offset + len(texts)
        yield pa.record_batch(
            [
                [split["file_name"]] * len(texts),
                group_numbers,
                texts,
                [None] * len(texts),
            ],
            _GROUPS,
        )


def _read_splits(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        try:
            if split["line_ends"] is None:
                raise OSError("its lines could not be counted")
            yield from _read_split(split, size)
        except _UNREADABLE as error:
            error_row = {
                "file_name": split["file_name"],
                "error": f"unreadable file: {error}",
            }
            yield pa.RecordBatch.from_pylist([error_row], _GROUPS)


def read_line_groups(files: DataFrame, size: int) -> DataFrame:
    """Return a ``(file_name, group_no, text, error)`` row for every ``size`` lines of the listed files.

    ``files`` has columns ``(file_name, uri, size_bytes)``. ``text`` keeps its newlines, and group numbers are 1-based.
    Files may be gzipped; uncompressed files that share a name are read as parts of one file, in URI order. An empty or
    unreadable file produces a row with an ``error``; callers must then discard any other rows from that file.
    """
    window_spec = "PARTITION BY file_name ORDER BY uris[0], start"
    num_partitions = get_shuffle_partitions(files)
    parts = files.filter("size_bytes > 0").selectExpr(
        "file_name",
        f"collect_list(uri) OVER (PARTITION BY file_name ORDER BY uri ROWS BETWEEN 0 PRECEDING AND {size} FOLLOWING)"
        " AS uris",
        "size_bytes",
        f"if(endswith(uri, '.gz'), size_bytes, {SPLIT_BYTES}) AS step",
    )
    splits = parts.selectExpr(
        "*", "explode(sequence(0L, size_bytes - 1, step)) AS start"
    ).selectExpr(
        "file_name",
        "uris",
        "start",
        "least(start + step, size_bytes) AS stop",
        f"lag(start) OVER ({window_spec}) IS NULL AS is_first",
        f"lead(start) OVER ({window_spec}) IS NULL AS is_last",
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*splits.dtypes, ("line_ends", "bigint")]
    )
    splits_with_counts = checkpoint(
        splits.repartition(num_partitions, "uris", "start").mapInArrow(
            _count_newlines_per_split, schema
        )
    )
    splits_with_offsets = splits_with_counts.withColumn(
        "before", expr(f"sum(line_ends) OVER ({window_spec}) - line_ends")
    )
    groups = splits_with_offsets.repartition(
        num_partitions, "uris", "start"
    ).mapInArrow(
        partial(_read_splits, size),
        "file_name string, group_no bigint, text binary, error string",
    )
    empty_files = (
        files.groupBy("file_name")
        .agg(expr("sum(size_bytes) AS bytes"))
        .filter("bytes = 0")
    )
    return groups.withColumn("text", expr("make_valid_utf8(string(text))")).unionByName(
        empty_files.selectExpr("file_name", "'empty file' AS error"),
        allowMissingColumns=True,
    )
