"""Tests for two-level running totals, row numbers and medians, the binned overlap join and report grids."""

import random
import statistics
from itertools import accumulate

from pyspark.sql.functions import spark_partition_id
from readloom.operators.intervals import overlap_join
from readloom.operators.ordering import (
    block_id_sql,
    exact_medians,
    add_row_numbers,
    add_running_totals,
)


def test_running_totals_carry_across_blocks(spark):
    rng, expected = random.Random(0), []
    for group in "ab":
        positions = sorted(rng.sample(range(-400_000, 400_000), 60))
        values = [rng.randrange(9) for _ in positions]
        markers = [rng.choice([None] * 9 + [pos]) for pos in positions]
        running_max = accumulate(
            markers, lambda acc, marker: acc if marker is None else marker
        )
        expected += zip(
            [group] * 60,
            positions,
            values,
            markers,
            accumulate(values),
            [sum(values)] * 60,
            running_max,
        )
    df = spark.createDataFrame(
        [row[:4] for row in expected], "g string, at long, value int, mark long"
    )
    actual_df = add_running_totals(
        df,
        ["g"],
        block_id_sql("at"),
        ["at"],
        sums={"sum": "value"},
        maxima={"latest": "mark"},
    )
    assert sorted(actual_df.collect()) == expected


def test_row_numbering_distributes_tied_rows_across_partitions(spark, uncoalesced):
    df = spark.range(0, 9_000, numPartitions=16).selectExpr(
        "if(id % 9 = 0, 'small', 'hot') AS g", "id % 9 = 0 AS x"
    )
    numbered_df = add_row_numbers(df, ["g"], ["x"])
    sizes = {"hot": 8_000, "small": 1_000}
    assert sorted(numbered_df.drop("x").collect()) == [
        (g, n + 1, size) for g, size in sizes.items() for n in range(size)
    ]
    assert (
        max(
            partition["count"]
            for partition in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2_500
    )


def test_medians_of_odd_and_even_sized_groups(spark, uncoalesced):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(50)) for _ in range(size)]
        for size in (1, 2, 7, 400, 1001)
    }
    df = spark.createDataFrame(
        [(g, x) for g, values in groups.items() for x in [*values, None]],
        "g int, x double",
    )
    actual = exact_medians(df, ["g"], "x").collect()
    assert sorted(actual) == [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]


def test_overlap_join_returns_each_match_once_for_any_interval_length(spark):
    rng = random.Random(0)

    def generate_intervals(max_length_exponent: int) -> list[tuple]:
        starts = [rng.randint(1, 10 ** rng.randint(1, 9)) for _ in range(120)]
        return [
            (
                n,
                "c",
                pos,
                pos + rng.randrange(10 ** rng.randint(0, max_length_exponent)),
            )
            for n, pos in enumerate(starts)
        ]

    rows = generate_intervals(5)
    features = generate_intervals(17)
    joined_df = overlap_join(
        spark.createDataFrame(rows, "row int, contig string, a long, b long"),
        "a",
        "b",
        spark.createDataFrame(
            features, "feature int, contig string, start_pos long, end_pos long"
        ),
        on="contig",
    )
    expected = [
        (r, f)
        for r, _, a, b in rows
        for f, _, start, end in features
        if a <= end and b >= start
    ]
    assert sorted(joined_df.select("row", "feature").collect()) == expected
