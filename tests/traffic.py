"""Measure shuffle write volume using Spark's executor metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run an action and return its result and the number of shuffle bytes it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before
