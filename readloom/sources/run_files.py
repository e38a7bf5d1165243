"""Per-run reads or alignments loaded from potentially corrupt files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from readloom.execution import (
    broadcast_staged_if_small,
    checkpoint,
    create_empty_df,
    stage,
)
from readloom.schemas import column_names

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInput:
    """A validated input. ``runs`` lists every run that has this input, with an ``error`` if it is corrupt.

    ``rows`` holds valid runs only, as corrupt runs are never partially loaded. ``rejected`` holds malformed records.
    """

    runs: DataFrame
    rows: DataFrame
    rejected: DataFrame | None = None

    @classmethod
    def of_table(cls, runs: DataFrame, rows: DataFrame) -> "RunInput":
        """Create an input from an already typed table, which cannot have parse errors."""
        return cls(runs.withColumn("error", lit(None).cast("string")), rows)

    @classmethod
    def of_files(
        cls, files: DataFrame, parse: Callable[[DataFrame], DataFrame], schema: str
    ) -> "RunInput":
        """Parse the files in a ``(run_id, uri)`` listing. A run is corrupt if it is empty or has a malformed record."""
        files = checkpoint(files)
        run_paths = files.groupBy("run_id").agg(expr("min(uri) AS path"))
        if files.isEmpty():
            return cls.of_table(run_paths, create_empty_df(files.sparkSession, schema))
        parsed = stage(parse(files))
        run_errors = parsed.groupBy("run_id").agg(
            expr("count(error) AS faults"), expr("max(error) AS fault")
        )
        error_expr = "if(faults IS NULL, 'no records', 'damaged input (' || faults || '): ' || fault) AS error"
        runs = checkpoint(
            run_paths.join(run_errors, "run_id", "left").selectExpr(
                "run_id", "path", error_expr
            )
        )
        valid_runs = broadcast_staged_if_small(
            runs.filter("error IS NULL").select("run_id")
        )
        rows = parsed.join(valid_runs, "run_id", "left_semi").select(
            column_names(schema)
        )
        return cls(
            runs,
            rows,
            parsed.filter("error IS NOT NULL").withColumnRenamed("error", "reason"),
        )

    def undamaged(self) -> DataFrame:
        """Return the rows of valid runs and warn about skipped runs, for jobs that cannot report per-run failures."""
        if corrupt_run_count := self.runs.filter("error IS NOT NULL").count():
            log.warning(
                "runs left out because their files are damaged: %d", corrupt_run_count
            )
        return self.rows

    def errors(self, error_column: str) -> DataFrame:
        """Return the corrupt runs with their error message in ``error_column``."""
        return self.runs.filter("error IS NOT NULL").select(
            "run_id", col("error").alias(error_column)
        )
