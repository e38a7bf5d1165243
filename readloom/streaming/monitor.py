"""Base classes that manage a streaming job's checkpoint location, output table and sink.

No job sets a watermark, because late data must never be dropped. State is keyed by run wherever
possible, which keeps it small even without eviction.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from readloom.execution import create_empty_df
from readloom.paths import exists
from readloom.schemas import TABLE_SCHEMAS
from readloom.sinks.commits import SnapshotStore
from readloom.sources.files import UNLIMITED_FILE_AGE

Transform = Callable[[DataFrame], DataFrame]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _identity(df: DataFrame) -> DataFrame:
    return df


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries started inside the block keep their own copy of them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that applies the ``track`` transform to the rows of ``table``.

    Restarting with the same ``out`` resumes from the checkpoint without data loss or duplicates.
    """

    table: str
    track: Transform
    has_large_state: bool = False

    def watch(self, spark: SparkSession, directory: str, **options: str) -> DataFrame:
        """Create the job's input stream from the Parquet files arriving in ``directory``."""
        return (
            spark.readStream.schema(TABLE_SCHEMAS[self.table])
            .options(maxFileAge=UNLIMITED_FILE_AGE, **options)
            .parquet(directory)
        )

    def start(
        self,
        stream: DataFrame,
        out: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or by default process all available data and stop.

        Every micro-batch commits all ``state_partitions``, and their number cannot change after the first start.
        It defaults to the session's number of shuffle partitions.
        """
        spark = stream.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_SETTINGS.items()
            if self.has_large_state
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self._writer(self.track(stream), f"{out}/table").option(
            "checkpointLocation", f"{out}/checkpoint"
        )
        with _override_session_conf(spark, settings):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    @abstractmethod
    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, df: DataFrame, path: str) -> DataStreamWriter:
        """Build the stream writer for the output table at ``path``."""

    def _of_no_rows(self, spark: SparkSession) -> DataFrame:
        return self.track(create_empty_df(spark, TABLE_SCHEMAS[self.table]))


@dataclass(frozen=True)
class SnapshotJob(StreamingJob):
    """A job that aggregates with ``track``, applies ``present`` and overwrites the table after each micro-batch.

    The overwrite is idempotent, so it is safe to replay a batch after a restart.
    """

    present: Transform = _identity

    def _writer(self, df: DataFrame, path: str) -> DataStreamWriter:
        def replace_table(batch_df: DataFrame, _batch_id: int) -> None:
            with SnapshotStore(batch_df.sparkSession, path).replace() as snapshot_dir:
                self.present(batch_df).write.parquet(snapshot_dir)

        return df.writeStream.outputMode("complete").foreachBatch(replace_table)

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        store = SnapshotStore(spark, f"{out}/table")
        return (
            store.read() if store.current() else self.present(self._of_no_rows(spark))
        )


@dataclass(frozen=True)
class AppendJob(StreamingJob):
    """A job that appends the final rows emitted by ``track`` using Spark's exactly-once file sink."""

    partition_by: tuple[str, ...] = ()

    def _writer(self, df: DataFrame, path: str) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", path)
        )

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        empty_df = self._of_no_rows(spark)
        if not exists(spark, f"{out}/table"):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(f"{out}/table")
