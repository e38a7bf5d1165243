"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    from_json,
    inline,
    least,
    lit,
    xxhash64,
)

from readloom.execution import checkpoint, can_broadcast, get_shuffle_partitions

ROWS_PER_SALT = 2_000
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys. Right and full joins are unsupported.

    Rows with a hot key are spread over up to one salt per shuffle partition, and the key's lookup rows are replicated
    per salt. Only the ``MAX_HOT_KEYS`` most frequent keys are broadcast, as no other can hold a large share of rows.
    Keys are counted first, so materialise ``df`` or pass a materialised table with the same keys as ``key_source``.
    """
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    keys_df = df if key_source is None else key_source
    frequent_keys = (
        keys_df.groupBy(key_hash.alias("_key"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    num_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(get_shuffle_partitions(df))
    )
    salt_counts = (
        frequent_keys.orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_key", num_salts)
        .collect()
    )
    if not salt_counts:
        return df.join(lookup, list(keys), how)

    hot_keys = broadcast(
        df.sparkSession.range(1).select(_inline_salt_counts(salt_counts))
    )
    salted_df = df.withColumn("_draw", xxhash64(*df.columns)).join(
        hot_keys, key_hash == col("_key"), "left"
    )
    salted_df = salted_df.select(
        *df.columns, expr("coalesce(pmod(_draw, _salts), 0) AS _salt")
    )
    replicated_lookup = lookup.join(hot_keys, key_hash == col("_key"), "left").select(
        *lookup.columns, expr("explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt")
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _inline_salt_counts(salt_counts: list) -> Column:
    json_entries = ", ".join(
        f'{{"_key": {key_hash}, "_salts": {num_salts}}}'
        for key_hash, num_salts in salt_counts
    )
    return inline(
        from_json(lit(f"[{json_entries}]"), "array<struct<_key: long, _salts: long>>")
    )


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with few rows per key, for joining to arbitrarily skewed data."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, is_materialised: bool = False) -> "Lookup":
        """Checkpoint ``table`` unless it is already materialised, then check whether it can be broadcast."""
        materialised = table if is_materialised else checkpoint(table)
        return cls(materialised, can_broadcast(materialised))

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Use a broadcast join if the lookup table is small enough, otherwise a salted join.

        A salted join scans the keys of ``df`` twice, so materialise it first if it is expensive to compute.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, how)
