"""Shuffle large numbers of small rows as compressed batches.

Spark shuffles row by row, at several times the size of the same data in a compressed columnar format. Here, a task's
rows that share a shuffle key (``address``) are packed into one binary value (``parcel``) and unpacked after the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod
from pyspark.sql.types import StructType

from readloom.execution import measure_size_bytes, get_shuffle_partitions
from readloom.functions.letters import slice_batch

Tables = Iterable[pa.Table]
Kernel = Callable[..., Tables]

_PACKED_SCHEMA = "address long, parcel binary"
_BUFFER_BYTES = 1 << 25
# Target number of bytes that a task deduplicates at a time.
_DEDUP_BUFFER_BYTES = 1 << 25
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def _rebatch_tables(tables: Tables) -> Iterator[pa.Table]:
    """Combine the input into non-empty tables of about ``_BUFFER_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    int_cols = [field.name for field in table.schema if pa.types.is_integer(field.type)]
    pq.write_table(
        table, sink, use_byte_stream_split=int_cols, **_PARQUET_WRITE_OPTIONS
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def _pack_tables(tables: Tables) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_tables(tables):
        sorted_rows = table.sort_by("address").drop_columns("address")
        shuffle_keys, counts = np.unique(
            table["address"].to_numpy(), return_counts=True
        )
        payloads = [
            _serialize_table(sorted_rows.slice(end - count, count))
            for end, count in zip(np.cumsum(counts), counts)
        ]
        yield pa.record_batch(
            {"address": shuffle_keys.astype(np.int64), "parcel": payloads}
        )


def pack_rows(df: DataFrame, kernel: Kernel = iter) -> DataFrame:
    """Pack rows into compressed batches by ``address``, optionally applying ``kernel`` to each task's tables first."""
    return df.mapInArrow(
        lambda batches: _pack_tables(kernel(map(pa.table, batches))), _PACKED_SCHEMA
    )


def shuffle_and_apply(
    packed_df: DataFrame,
    kernel: Kernel,
    schema: StructType | str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Shuffle packed batches and call ``kernel`` once per ``address``, with its rows as a stream of tables.

    If a packed ``lookup`` is given, its matching rows are also passed as one table, and unmatched keys are dropped,
    as in an inner join. The kernel's output must match ``schema``; without one, it is repacked by its new ``address``.
    """
    has_lookup = lookup is not None

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist())
        )
        for _, group in groupby(rows, itemgetter(0)):
            lookup_tables = []
            for _, payload, is_lookup in group:
                if is_lookup:
                    lookup_tables.append(_deserialize_table(payload))
                elif lookup_tables or not has_lookup:
                    tables = _rebatch_tables(
                        map(
                            _deserialize_table,
                            chain([payload], map(itemgetter(1), group)),
                        )
                    )
                    yield from (
                        kernel(tables, pa.concat_tables(lookup_tables))
                        if lookup_tables
                        else kernel(tables)
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = apply_kernel(batches)
        return (
            (batch for table in tables for batch in table.to_batches())
            if schema
            else _pack_tables(tables)
        )

    tagged_df = packed_df.withColumn("is_lookup", lit(False))
    if has_lookup:
        tagged_df = tagged_df.union(lookup.withColumn("is_lookup", lit(True)))
    shuffled_df = tagged_df.repartitionById(
        get_shuffle_partitions(tagged_df),
        expr(f"int(pmod(address, {get_shuffle_partitions(tagged_df)}))"),
    )
    return shuffled_df.sortWithinPartitions("address", desc("is_lookup")).mapInArrow(
        process_partition, schema or _PACKED_SCHEMA
    )


def deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by ``keys``, taking the minimum of each other column independently. ``df`` is read twice.

    Rows are aggregated before the shuffle and incrementally after it, so any number of them may share a key.
    """
    value_cols = [name for name in df.columns if name not in keys]

    def aggregate_min(table: pa.Table) -> pa.Table:
        groups = table.group_by(
            table.drop_columns(value_cols).column_names, use_threads=False
        )
        return groups.aggregate([(name, "min") for name in value_cols]).rename_columns(
            table.column_names
        )

    def merge_partial_aggregates(tables: Tables) -> Iterator[pa.Table]:
        merged = []
        for table in tables:
            merged = [aggregate_min(pa.concat_tables([*merged, table]))]
        return (chunk for table in merged for chunk in slice_batch(table))

    df = df.select(*keys, *value_cols)
    num_buckets = max(
        measure_size_bytes(df) // _DEDUP_BUFFER_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = df.select(pmod(F.hash(*keys), lit(num_buckets)).alias("address"), "*")
    return shuffle_and_apply(
        pack_rows(bucketed_df, partial(map, aggregate_min)),
        merge_partial_aggregates,
        df.schema,
    )
