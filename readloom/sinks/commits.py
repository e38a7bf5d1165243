"""Commit protocols for safely replacing output on a plain file system: full snapshots and per-run commits.

Both write to a new folder and then commit it. A job that fails midway leaves an uncommitted folder that is
invisible to readers. Superseded folders remain until the site's retention policy removes them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, concat, expr, lit, spark_partition_id

from readloom.execution import broadcast_if_small, create_empty_df
from readloom.paths import (
    exists,
    list_folder,
    resolve_filesystem,
    qualify_path,
    read_chunks,
    write_atomically,
)

_POINTER_FILE = "CURRENT"
_NUM_SALTS = 8


def _generate_version_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_partition_value() -> Column:
    """Return the partition value for ``run_id``: the ID itself, or its MD5 hash if it is not a safe folder name."""
    return expr(r"if(run_id RLIKE r'\A[A-Za-z0-9._-]{1,100}\z', run_id, md5(run_id))")


def repartition_by_run(df: DataFrame) -> DataFrame:
    """Repartition by salted ``run_id`` before writing. Spark further splits any partitions that are still large."""
    salted = df.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    return salted.hint("rebalance", "run_id", "_salt").drop("_salt")


def write_by_run(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by run. Each task writes one file per run, so input partitions should have few runs."""
    df.withColumn("run", run_partition_value()).write.partitionBy("run").parquet(
        path, compression="zstd"
    )


@dataclass(frozen=True)
class SnapshotStore:
    """Store of versioned full snapshots. The ``CURRENT`` file points to the folder of the latest version."""

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        if not exists(self.spark, f"{self.path}/{_POINTER_FILE}"):
            return None
        version = b"".join(
            read_chunks(qualify_path(self.spark, f"{self.path}/{_POINTER_FILE}"))
        )
        return f"{self.path}/{version.decode()}"

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a new folder to write into, and make it current if the block succeeds."""
        version = _generate_version_name()
        yield f"{self.path}/{version}"
        self.make_current(version)

    def make_current(self, version: str) -> None:
        """Atomically point ``CURRENT`` to ``version``, the folder name of a fully written snapshot."""
        write_atomically(
            *resolve_filesystem(qualify_path(self.spark, self.path)),
            _POINTER_FILE,
            [version.encode()],
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new Parquet snapshot and read it back."""
        with self.replace() as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self) -> DataFrame | None:
        """Read the latest snapshot committed by :meth:`write`, or return ``None`` if there is none."""
        folder = self.current()
        return self.spark.read.parquet(folder) if folder else None


@dataclass(frozen=True)
class RunStore:
    """Output store with per-run commits.

    Each write goes to ``batches/NAME`` and then records its runs under ``commits/batch=NAME``. Readers use each
    run's latest commit, so rewriting some runs does not affect the others.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def batch(self, runs: DataFrame) -> Iterator[str]:
        """Yield a new folder to write into, and commit ``runs`` to it if the block succeeds."""
        batch_name = _generate_version_name()
        yield f"{self.path}/batches/{batch_name}"
        runs.select("run_id").distinct().write.parquet(
            f"{self.path}/commits/batch={batch_name}"
        )

    def _batches(self) -> list[str]:
        entries = list_folder(self.spark, f"{self.path}/commits")
        return [
            entry.removeprefix("batch=")
            for entry in entries
            if entry.startswith("batch=")
        ]

    def committed(self) -> DataFrame:
        """Return ``(run_id, batch, folder)`` for each run's latest commit."""
        if not self._batches():
            return create_empty_df(
                self.spark, "run_id string, batch string, folder string"
            )
        return (
            self.spark.read.schema("run_id string, batch string")
            .parquet(f"{self.path}/commits")
            .groupBy("run_id")
            .agg(expr("max(batch) AS batch"))
            .withColumn("folder", concat(lit(f"{self.path}/batches/"), "batch"))
        )

    def without_committed(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose run is already committed."""
        if not self._batches():
            return df
        return df.join(
            broadcast_if_small(self.committed().select("run_id")), "run_id", "left_anti"
        )

    def scan(self, table: str, schema: str, runs: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but also return each row's source ``file`` and its ``row`` index within that file."""
        empty_df = create_empty_df(self.spark, f"{schema}, file string, row bigint")
        if not self._batches():
            return empty_df
        commits = self.committed().drop("folder")
        selected_commits = broadcast_if_small(
            commits if runs is None else commits.join(runs, "run_id", "left_semi")
        )
        folders = []
        for batch, partition_values in (
            selected_commits.groupBy("batch")
            .agg(collect_list(run_partition_value()))
            .collect()
        ):
            folder, selected_partitions = f"{self.path}/batches/{batch}/{table}", {
                f"run={value}" for value in partition_values
            }
            partitions = {
                entry
                for entry in list_folder(self.spark, folder)
                if entry.startswith("run=")
            }
            folders += (
                [folder]
                if partitions <= selected_partitions
                else [
                    f"{folder}/{entry}"
                    for entry in sorted(partitions & selected_partitions)
                ]
            )
        if not folders:
            return empty_df
        batch = "substring_index(substring_index(_metadata.file_path, '/batches/', -1), '/', 1) AS batch"
        return (
            self.spark.read.schema(schema)
            .parquet(*folders, recursiveFileLookup=True)
            .selectExpr(
                "*", "_metadata.file_name AS file", "_metadata.row_index AS row", batch
            )
            .join(selected_commits, ["run_id", "batch"], "left_semi")
            .select(empty_df.columns)
        )

    def read(self, table: str, schema: str, runs: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of the Parquet table stored in each batch's ``table`` subfolder.

        If ``runs`` is given, return only their rows and prune all other batches and partitions.
        """
        return self.scan(table, schema, runs).drop("file", "row")
