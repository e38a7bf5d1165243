"""Apply a user-defined Python function to each run, isolating exceptions so that they fail only that run."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readloom.execution import checkpoint


def apply_to_runs(
    runs: DataFrame,
    func: Callable[[list[str]], Any],
    result_schema: str,
    parallelism: int,
) -> DataFrame:
    """Call ``func`` with the manifest ``fields`` of each run, across ``parallelism`` tasks.

    ``func`` must return a tuple or dict matching the DDL ``result_schema``, or a scalar if that has one column.
    The output has ``run_id``, ``status`` ('completed' or 'failed'), the result columns and ``error``. It
    is checkpointed, so reusing it does not call the function again.
    """
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(result_schema)))

    def try_apply(fields: list[str]) -> tuple[pa.Scalar | None, str | None]:
        try:
            value = func(fields)
            return (
                pa.scalar(
                    value if isinstance(value, tuple | dict) else (value,), result_type
                ),
                None,
            )
        except Exception as error:
            return None, str(error) or type(error).__name__

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, errors = zip(*map(try_apply, batch["fields"].to_pylist()))
            columns = [
                batch["run_id"],
                pa.array(results, result_type),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(columns, ["run_id", "result", "error"])

    return checkpoint(
        runs.select("run_id", "fields")
        .repartition(parallelism, "run_id")
        .mapInArrow(
            process_partition,
            f"run_id string, result struct<{result_schema}>, error string",
        )
        .selectExpr(
            "run_id",
            "if(error IS NULL, 'completed', 'failed') AS status",
            "result.*",
            "error",
        )
    )
