"""Skew-tolerant running totals, row numbers and medians.

A plain window function processes each group in a single task, and one run, contig or study may hold a third of
all rows. These operators use two stages instead: within ordered blocks, then over one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from readloom.execution import broadcast_if_small, checkpoint

BLOCK_BITS = 14


def block_id_sql(column: str) -> str:
    """Return SQL that buckets an integer column into blocks of at most 16,384 distinct values."""
    return f"shiftright({column}, {BLOCK_BITS})"


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    block: str,
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of SQL expressions, per group, up to and including each row.

    Rows are ordered by the SQL expression ``block`` and then by ``order``; only a block has to fit in one task.
    Each sum NAME also adds ``NAME_overall``, the total for the whole group.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
    agg_exprs = {
        name: F.expr(f"{agg_funcs[name]}({expr})")
        for name, expr in {**sums, **maxima}.items()
    }
    with_block_ids = df.withColumn("_block", F.expr(block))

    group_window = Window.partitionBy(*groups).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        with_block_ids.groupBy(*groups, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            *groups,
            "_block",
            *(
                F.expr(f"{fn}({name})").over(preceding_blocks).alias(f"_carried_{name}")
                for name, fn in agg_funcs.items()
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_overall") for name in sums),
        )
    )
    running_window = (
        Window.partitionBy(*groups, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_block_ids.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .join(block_offsets, [*groups, "_block"])
        .selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in sums),
            *(f"{name}_overall" for name in sums),
            *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima),
        )
    )


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` by ``order`` within each group, and ``group_rows``. Ties are broken arbitrarily.

    Any sort keys work, since the blocks come from Spark's range partitioning. Group keys must not be null.
    """
    # Salt the range key with the source partition ID, so that even rows with identical keys are split up.
    sorted_df = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*groups, *order, "_source")
        .sortWithinPartitions(*groups, *order)
        .selectExpr(
            *df.columns,
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    group_window = Window.partitionBy(*groups)
    offsets = (
        sorted_df.groupBy(*groups, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_id) AS _last_id"))
        .select(
            *groups,
            "_range",
            (
                F.sum("_rows").over(group_window.orderBy("_range")) - col("_last_id")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    return sorted_df.join(broadcast_if_small(offsets), [*groups, "_range"]).selectExpr(
        *df.columns, "_id + _shift AS row_no", "group_rows"
    )


def exact_medians(df: DataFrame, groups: Sequence[str], value_sql: str) -> DataFrame:
    """Compute the exact ``median`` of a SQL expression per group, with its non-null count as ``group_rows``."""
    values = df.selectExpr(*groups, f"{value_sql} AS _value").filter(
        "_value IS NOT NULL"
    )
    return (
        add_row_numbers(values, groups, ["_value"])
        .filter("row_no IN ((group_rows + 1) div 2, group_rows div 2 + 1)")
        .groupBy(*groups, "group_rows")
        .agg(F.expr("avg(_value) AS median"))
    )
