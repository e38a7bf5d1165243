"""Overlap join for genomic intervals, implemented as an equi-join on position bins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from readloom.execution import broadcast_if_small

_MIN_BIN_BITS = 12
_BITS_PER_LEVEL = 10


def _explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.withColumn(
        "_bin", expr(f"explode(sequence({start_col} >> _bits, {end_col} >> _bits))")
    )


def overlap_join(
    df: DataFrame, start_col: str, end_col: str, features: DataFrame, on: str
) -> DataFrame:
    """Join each row to the features whose ``[start_pos, end_pos]`` overlaps its ``[start_col, end_col]``.

    Positions must be positive. Each feature uses the smallest bin width at which it spans at most about a
    thousand bins, which bounds the fan-out. Rows are binned at every width in use, normally just one.
    """
    level_sql = f"greatest(ceil((log2(end_pos - start_pos + 1) - {_MIN_BIN_BITS}) / {_BITS_PER_LEVEL}) - 1, 0)"
    with_bin_bits = features.withColumn(
        "_bits", expr(f"int({_MIN_BIN_BITS} + {_BITS_PER_LEVEL} * {level_sql})")
    )
    binned_features = broadcast_if_small(
        _explode_bins(with_bin_bits, "start_pos", "end_pos")
    )
    bin_bits = binned_features.agg(collect_set("_bits")).first()[0] or [_MIN_BIN_BITS]
    return (
        _explode_bins(
            df.withColumn("_bits", explode(lit(bin_bits))), start_col, end_col
        )
        .join(binned_features, [on, "_bits", "_bin"])
        # Deduplicate pairs that share several bins by keeping only the bin where their overlap starts.
        .filter(
            f"{start_col} <= end_pos AND {end_col} >= start_pos AND greatest({start_col}, start_pos) >> _bits = _bin"
        )
        .drop("_bits", "_bin")
    )
