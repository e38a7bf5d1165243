"""Bucketed, sorted Parquet tables that can be joined on the bucket key without a shuffle.

Spark only supports bucketing through its catalog. Each call registers a temporary external table over the folder, so
no persistent metastore is needed and dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from readloom.execution import DENSE, new_checkpoint_path, get_shuffle_partitions
from readloom.paths import qualify_path


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"readloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, folder: str, bucket_key: str, buckets: int) -> None:
    """Write one sorted file per bucket to a new folder. ``bucket_key`` may list columns separated by ``", "``."""
    columns = bucket_key.split(", ")
    with _temp_external_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(buckets, *columns)
            .write.bucketBy(buckets, columns)
            .sortBy(columns)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(df.sparkSession, folder),
            compression=DENSE,
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: str, bucket_key: str, buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_buckets`. The bucket key and bucket count must match the write."""
    location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = (
        f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {buckets} BUCKETS"
    )
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def stage_buckets(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stage ``df`` as a bucketed table on shared storage. No shuffle is needed right after grouping by ``columns``."""
    folder = new_checkpoint_path(df.sparkSession, "stage")
    bucket_key = ", ".join(columns)
    buckets = get_shuffle_partitions(df)
    write_buckets(df, folder, bucket_key, buckets)
    return read_buckets(
        df.sparkSession,
        folder,
        ", ".join(map(" ".join, df.dtypes)),
        bucket_key,
        buckets,
    )
