"""Shared Spark execution helpers for checkpointing, staging and size-checked broadcasts."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 64 << 20
# Base sequences need entropy coding to compress well, which the default Parquet codec lacks.
DENSE = "zstd"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlsplit(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="readloom-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that readers get column pruning and accurate size statistics."""
    path = new_checkpoint_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Run :func:`stage` and have Spark delete the upstream shuffle files as soon as the write finishes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return stage(df)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def measure_size_bytes(staged_df: DataFrame) -> int:
    """Compute the in-memory size of a materialized DataFrame with a flat schema from its data, not plan estimates."""
    string_size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in staged_df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join(
        [f"{8 * (len(staged_df.columns) + 1)}L", *string_size_exprs]
    )
    return staged_df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def can_broadcast(staged_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast threshold."""
    return measure_size_bytes(staged_df) <= BROADCAST_BYTES


def broadcast_staged_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the threshold.

    Otherwise the join falls back to a shuffle, where adaptive query execution can handle skew on the other side.
    """
    return broadcast(staged_df) if can_broadcast(staged_df) else staged_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then apply :func:`broadcast_staged_if_small`."""
    return broadcast_staged_if_small(checkpoint(df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly stops small but expensive input being coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(staged_df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame to the default parallelism only if it has fewer partitions than that."""
    parallelism = staged_df.sparkSession.sparkContext.defaultParallelism
    return (
        staged_df
        if staged_df.rdd.getNumPartitions() >= parallelism
        else staged_df.repartition(parallelism)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
