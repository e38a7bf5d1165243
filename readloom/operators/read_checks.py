"""The eleven read-quality checks. Each returns a profile per run and mate with a ``status`` on every row.

All reads and positions are included, without sampling or binning. The window functions run over histograms,
whose size does not grow with the number of reads.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from readloom.execution import broadcast_if_small
from readloom.operators.read_tallies import ADAPTERS, READ_FILE_KEYS, ReadTallies

STATUSES = ("PASS", "WARN", "FAIL")
SEVERITY = f"int(array_position(array{STATUSES}, status))"
PERCENTILES = (10, 25, 50, 75, 90)

_READ_FILE_PARTITION = "PARTITION BY run_id, mate"


def _status_sql(warn: str, fail: str) -> str:
    return f"CASE WHEN {fail} THEN 'FAIL' WHEN {warn} THEN 'WARN' ELSE 'PASS' END AS status"


def _percent_status_sql(numerator: str, denominator: str, warn: int, fail: int) -> str:
    """Return status SQL for percentage thresholds, using integers so a value exactly at one does not trigger it."""
    return _status_sql(
        f"100 * ({numerator}) > {warn} * {denominator}",
        f"100 * ({numerator}) > {fail} * {denominator}",
    )


def basic_statistics(tallies: ReadTallies) -> DataFrame:
    """Compute read count, base count, length range and GC content. Always passes."""
    agg_exprs = (
        "sum(n) FILTER (WHERE measure = 'length') AS read_count",
        "sum(n * value) FILTER (WHERE measure = 'length') AS bases",
        "min(value) FILTER (WHERE measure = 'length') AS min_length",
        "max(value) FILTER (WHERE measure = 'length') AS max_length",
        "try_divide(100 * sum(total) FILTER (WHERE measure = 'gc_percent'), "
        "sum(total) FILTER (WHERE measure = 'called')) AS gc_percent",
        "'PASS' AS status",
    )
    return (
        tallies.per_read("length", "called", "gc_percent")
        .groupBy(*READ_FILE_KEYS)
        .agg(*map(expr, agg_exprs))
    )


def base_quality(tallies: ReadTallies) -> DataFrame:
    """Compute the mean and percentiles of quality per position, and check the lower quartile and median."""
    position_partition = f"{_READ_FILE_PARTITION}, base_pos"
    return (
        tallies.per_base("quality")
        .selectExpr(
            "*",
            f"sum(n) OVER ({position_partition} ORDER BY value) AS upto",
            f"sum(n) OVER ({position_partition}) AS whole",
        )
        .groupBy(*READ_FILE_KEYS, "base_pos")
        .agg(
            expr("sum(n) AS bases"),
            expr("sum(n * value) / sum(n) AS mean_quality"),
            *(
                expr(f"min(value) FILTER (WHERE 100 * upto >= {p} * whole) AS p{p}")
                for p in PERCENTILES
            ),
        )
        .selectExpr(
            "*", _status_sql(warn="p25 < 10 OR p50 < 25", fail="p25 < 5 OR p50 < 20")
        )
    )


def tile_quality(tallies: ReadTallies) -> DataFrame:
    """Compute mean quality per flow-cell tile and position, and check how far it is below the mean of all tiles."""
    quality_drop_sql = "round(all_tiles_mean - mean_quality, 6)"
    return (
        tallies.per_base("tile")
        .selectExpr(
            *READ_FILE_KEYS,
            "value AS tile",
            "base_pos",
            "n AS bases",
            "total / n AS mean_quality",
        )
        .selectExpr(
            "*",
            f"avg(mean_quality) OVER ({_READ_FILE_PARTITION}, base_pos) AS all_tiles_mean",
        )
        .selectExpr(
            "*",
            _status_sql(
                warn=f"{quality_drop_sql} > 5", fail=f"{quality_drop_sql} > 10"
            ),
        )
    )


def read_quality(tallies: ReadTallies) -> DataFrame:
    """Compute the histogram of per-read mean quality and check its mode."""
    mode_sql = f"first(value) OVER ({_READ_FILE_PARTITION} ORDER BY n DESC, value) AS modal_quality"
    return (
        tallies.per_read("mean_quality")
        .selectExpr(
            *READ_FILE_KEYS, "value AS mean_quality", "n AS read_count", mode_sql
        )
        .selectExpr(
            "*", _status_sql(warn="modal_quality < 27", fail="modal_quality < 20")
        )
    )


def _count_bases_by_position(tallies: ReadTallies) -> DataFrame:
    count_exprs = [
        f"sum(if(value IN ({ord(base)}, {ord(base.upper())}), n, 0)) AS {base}_bases"
        for base in "acgtn"
    ]
    by_position = tallies.per_base("letter").groupBy(*READ_FILE_KEYS, "base_pos")
    return by_position.agg(expr("sum(n) AS bases"), *map(expr, count_exprs))


def base_content(tallies: ReadTallies) -> DataFrame:
    """Compute A, C, G and T percentages per position, and check the imbalance between complementary bases."""
    imbalance_sql = "greatest(abs(a_bases - t_bases), abs(g_bases - c_bases))"
    return (
        _count_bases_by_position(tallies)
        .withColumn("called", expr("a_bases + c_bases + g_bases + t_bases"))
        .filter("called > 0")
        .selectExpr(
            *READ_FILE_KEYS,
            "base_pos",
            "called",
            *(f"100 * {base}_bases / called AS {base}_percent" for base in "acgt"),
            _percent_status_sql(imbalance_sql, "called", warn=10, fail=20),
        )
    )


def read_gc(tallies: ReadTallies) -> DataFrame:
    """Compute the per-read GC histogram and check its deviation from a normal distribution centred on its mode."""
    distributions = (
        tallies.per_read("gc_percent")
        .selectExpr(
            "*",
            f"first(value) OVER ({_READ_FILE_PARTITION} ORDER BY n DESC, value) AS centre",
        )
        .groupBy(*READ_FILE_KEYS, "centre")
        .agg(
            expr("sum(n) AS all_reads"),
            expr(
                "sum(n * (value - centre) * (value - centre)) / greatest(sum(n) - 1, 1) AS variance"
            ),
            expr("map_from_entries(collect_list(struct(value, n))) AS histogram"),
        )
    )
    expected_sql = "all_reads * exp(-pow(gc_percent - centre, 2) / (2 * variance)) / sqrt(2 * pi() * variance)"
    deviation_sql = f"100 * sum(abs(read_count - expected)) OVER ({_READ_FILE_PARTITION}) / all_reads AS deviation_percent"
    return (
        distributions.withColumn("gc_percent", expr("explode(sequence(0, 100))"))
        .selectExpr(
            "*",
            "coalesce(histogram[gc_percent], 0) AS read_count",
            f"CASE WHEN variance = 0 THEN read_count WHEN {expected_sql} < 1e-9 THEN 0 ELSE {expected_sql} END AS expected",
        )
        .selectExpr(
            *READ_FILE_KEYS, "gc_percent", "read_count", "expected", deviation_sql
        )
        .selectExpr(
            "*",
            _status_sql(warn="deviation_percent > 15", fail="deviation_percent > 30"),
        )
    )


def base_n(tallies: ReadTallies) -> DataFrame:
    """Compute the percentage of uncalled (N) bases at each position."""
    return _count_bases_by_position(tallies).selectExpr(
        *READ_FILE_KEYS,
        "base_pos",
        "bases",
        "n_bases",
        "100 * n_bases / bases AS n_percent",
        _percent_status_sql("n_bases", "bases", warn=5, fail=20),
    )


def length_distribution(tallies: ReadTallies) -> DataFrame:
    """Compute the histogram of read lengths. Warns if lengths vary and fails if any read is empty."""
    status_sql = _status_sql(
        warn=f"count(*) OVER ({_READ_FILE_PARTITION}) > 1",
        fail=f"min(value) OVER ({_READ_FILE_PARTITION}) = 0",
    )
    return tallies.per_read("length").selectExpr(
        *READ_FILE_KEYS, "value AS read_length", "n AS read_count", status_sql
    )


def duplication_levels(tallies: ReadTallies) -> DataFrame:
    """Compute the histogram of sequence duplication levels and check the percentage of duplicate reads."""
    return (
        tallies.sequences()
        .groupBy(*READ_FILE_KEYS, "copies")
        .agg(expr("count(*) AS sequences"), expr("sum(copies) AS read_count"))
        .selectExpr(
            "*",
            f"sum(read_count - sequences) OVER ({_READ_FILE_PARTITION}) AS redundant",
            f"sum(read_count) OVER ({_READ_FILE_PARTITION}) AS all_reads",
        )
        .selectExpr(
            "* EXCEPT (redundant, all_reads)",
            "100 * redundant / all_reads AS redundant_percent",
            _percent_status_sql("redundant", "all_reads", warn=30, fail=50),
        )
    )


def overrepresented(tallies: ReadTallies) -> DataFrame:
    """Find sequences that make up more than 0.1% of the reads. Fails above 1%."""
    totals = (
        tallies.per_read("length")
        .filter("value > 0")
        .groupBy(*READ_FILE_KEYS)
        .agg(expr("sum(n) AS all_reads"))
    )
    return (
        tallies.sequences()
        .join(broadcast_if_small(totals), list(READ_FILE_KEYS))
        .filter("1000 * copies > all_reads")
        .selectExpr(
            *READ_FILE_KEYS,
            "leading_bases",
            "copies AS read_count",
            "100 * copies / all_reads AS share_percent",
            _percent_status_sql("copies", "all_reads", warn=0, fail=1),
        )
    )


def adapter_content(tallies: ReadTallies) -> DataFrame:
    """Compute the cumulative percentage of reads in which each adapter starts at or before each position."""
    position_window = f"({_READ_FILE_PARTITION}, measure ORDER BY value)"
    cumulative_counts = (
        tallies.per_read("length", *ADAPTERS)
        .selectExpr("*", f"max(value) OVER ({_READ_FILE_PARTITION}) AS longest")
        .filter("measure != 'length'")
        .selectExpr(
            "*",
            f"sum(n) OVER ({_READ_FILE_PARTITION}, measure) AS all_reads",
            f"sum(if(value > 0, n, 0)) OVER {position_window} AS reached",
            f"if(row_number() OVER {position_window} = 1, 1, value) AS holds_from",
            f"coalesce(lead(value) OVER {position_window} - 1, longest) AS holds_to",
        )
    )
    return (
        cumulative_counts.filter("holds_from <= holds_to")
        .withColumn("base_pos", expr("explode(sequence(holds_from, holds_to))"))
        .selectExpr(
            *READ_FILE_KEYS,
            "measure AS adapter",
            "base_pos",
            "if(base_pos < value, 0, reached) AS read_count",
            "100 * read_count / all_reads AS share_percent",
            _percent_status_sql("read_count", "all_reads", warn=5, fail=10),
        )
    )


class Check(NamedTuple):
    """A QC check's profile function, and whether a run and mate with no profile rows defaults to PASS."""

    profile: Callable[[ReadTallies], DataFrame]
    passes_when_silent: bool = True


# Checks keyed by the module names used in QC archives.
CHECKS = {
    "Basic Statistics": Check(basic_statistics),
    "Per base sequence quality": Check(base_quality),
    "Per tile sequence quality": Check(tile_quality, passes_when_silent=False),
    "Per sequence quality scores": Check(read_quality),
    "Per base sequence content": Check(base_content),
    "Per sequence GC content": Check(read_gc),
    "Per base N content": Check(base_n),
    "Sequence Length Distribution": Check(length_distribution),
    "Sequence Duplication Levels": Check(duplication_levels),
    "Overrepresented sequences": Check(overrepresented),
    "Adapter Content": Check(adapter_content),
}


def get_worst_verdicts(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(run_id, mate, qc_module, status)`` with the worst status in each profile from ``CHECKS``."""
    default_pass_modules = lit(
        [module for module, check in CHECKS.items() if check.passes_when_silent]
    )
    statuses = [
        profiles["Basic Statistics"].select(
            *READ_FILE_KEYS, explode(default_pass_modules).alias("qc_module"), "status"
        )
    ]
    statuses += [
        profile.select(*READ_FILE_KEYS, lit(module), "status")
        for module, profile in profiles.items()
    ]
    worst_status = expr(f"element_at(array{STATUSES}, max({SEVERITY})) AS status")
    return (
        reduce(DataFrame.union, statuses)
        .groupBy(*READ_FILE_KEYS, "qc_module")
        .agg(worst_status)
    )


def compare_mate_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per module, count mate 1 verdicts across runs, and the runs where mate 2's verdict is worse or better."""
    return (
        verdicts.filter(f"status IN {STATUSES} AND mate IN (1, 2)")
        .groupBy("run_id", "qc_module")
        .agg(
            *(
                expr(f"max({SEVERITY}) FILTER (WHERE mate = {n}) AS severity_{n}")
                for n in (1, 2)
            )
        )
        .groupBy("qc_module")
        .agg(
            expr("count_if(severity_1 = 1) AS passed"),
            expr("count_if(severity_1 = 2) AS warned"),
            expr("count_if(severity_1 = 3) AS failed"),
            expr("count(severity_1, severity_2) AS compared_runs"),
            expr("count_if(severity_2 > severity_1) AS mate_2_worse"),
            expr("count_if(severity_2 < severity_1) AS mate_2_better"),
        )
    )
