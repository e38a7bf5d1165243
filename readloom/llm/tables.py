"""Reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_SMALL_TABLE_MAX_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``. Small tables with few files are repartitioned across all cores to avoid a single task."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if len(df.inputFiles()) < parallelism and df.count() <= _SMALL_TABLE_MAX_ROWS
        else df
    )
