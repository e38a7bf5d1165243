"""Text writers that derive output file names from column values."""

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string

from readloom.paths import (
    make_folder,
    resolve_filesystem,
    qualify_path,
    encode_file_name,
    write_atomically,
)


def _concat_bodies_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Group consecutive rows by file name, returning each name with its bodies as one slice of the Arrow buffer."""
    names = pc.run_end_encode(batch["file_name"])
    bodies = batch["body"].fill_null("").cast(pa.large_string())
    _, offsets, data = bodies.buffers()
    boundaries = np.frombuffer(offsets, np.int64)[
        bodies.offset + np.append(0, names.run_ends)
    ].tolist()
    return zip(
        names.values.to_pylist(),
        (data[start:stop] for start, stop in pairwise(boundaries)),
    )


def write_files(df: DataFrame, folder: str, keep_existing: bool = False) -> None:
    """Atomically write each ``(file_name, body)`` row as a small file from the executors.

    Consecutive rows in a partition that share a name are streamed into one file. Writes are idempotent, so
    tasks can be safely retried after an executor is lost.
    """
    uri = qualify_path(df.sparkSession, folder)
    make_folder(uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, location = resolve_filesystem(uri)
        for file_name, chunks in groupby(
            chain.from_iterable(map(_concat_bodies_by_file, batches)), key=itemgetter(0)
        ):
            encoded_name = encode_file_name(file_name)
            if (
                not keep_existing
                or filesystem.get_file_info(f"{location}/{encoded_name}").type
                == fs.FileType.NotFound
            ):
                write_atomically(
                    filesystem, location, encoded_name, (body for _, body in chunks)
                )
        return iter(())

    writes = df.select("file_name", "body").mapInArrow(
        write_partition, "file_name string"
    )
    writes.write.format("noop").mode("append").save()


def write_ordered_parts(
    df: DataFrame, folder: str, file_name: Column, text: Column, sort_keys: list[str]
) -> None:
    """Write large text files in parallel, each as a ``file=NAME`` folder of part files to be read in name order.

    Rows are range-partitioned by ``sort_keys`` only, so files with the same key values are split at the same rows.
    """
    (
        df.select(file_name.alias("file"), text.alias("text"), *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions("file", *sort_keys)
        .select("file", "text")
        .write.partitionBy("file")
        .text(folder)
    )


def write_fastq(
    reads: DataFrame, folder: str, sort_key: str, suffix: Column | str = "mate"
) -> None:
    """Write ``RUN_SUFFIX.fastq`` for each run, sorted by ``sort_key`` to keep the mates' part files in sync."""
    file_name = format_string("%s_%s.fastq", "run_id", suffix)
    record = expr(r"concat('@', read_name, '\n', seq, '\n+\n', qual)")
    write_ordered_parts(reads, folder, file_name, record, ["run_id", sort_key])
