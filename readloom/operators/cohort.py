"""Cross-run aggregations and comparisons of published records by sample, study and instrument."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readloom.execution import broadcast_if_small, checkpoint
from readloom.operators.ordering import exact_medians
from readloom.operators.run_records import RECORD_RATES, rate_sql
from readloom.sources.manifest import UNKNOWN

OUTLIER_METRICS = (*RECORD_RATES, "insert_size_mean")
OUTLIER_Z_THRESHOLD = 3.5
MIN_STUDY_RUNS = 5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745

_HAS_COUNTS = "total_reads IS NOT NULL AND mapped_reads IS NOT NULL"


def aggregate_by_sample(records: DataFrame) -> DataFrame:
    """Aggregate runs by known sample: read totals, pooled mapping rate, and min and max per-run mapping rate."""
    return (
        records.filter(f"{_HAS_COUNTS} AND sample_name != '{UNKNOWN}'")
        .groupBy("sample_name")
        .agg(
            expr("count(*) AS runs"),
            expr("sum(total_reads) AS total_reads"),
            expr("sum(mapped_reads) AS mapped_reads"),
            expr("min(mapping_rate) AS lowest"),
            expr("max(mapping_rate) AS highest"),
        )
        .selectExpr(
            "* EXCEPT (lowest, highest)",
            f"{rate_sql('mapped_reads')} AS mapping_rate",
            "lowest AS min_mapping_rate",
            "highest AS max_mapping_rate",
        )
    )


def roll_up_by_study_and_instrument(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate progress and mapping metrics by study and instrument, with subtotals for each and a grand total."""
    grouping_sets_sql = """
        stack(4, 'both', study, instrument, 'study', study, '*', 'instrument', '*', instrument, 'all', '*', '*')
            AS (grain, study, instrument)
    """
    group_keys = ["grain", "study", "instrument"]
    record_columns = [
        "sample_id",
        "total_reads",
        "mapped_reads",
        "insert_size_mean",
        "fastqc_fail",
    ]
    run_metrics = checkpoint(
        runs.join(records.select(record_columns), expr("run_id = sample_id"), "left")
    )
    stacked = run_metrics.selectExpr(grouping_sets_sql, *record_columns)
    totals = stacked.groupBy(group_keys).agg(
        expr("count(*) AS runs"),
        expr("count(sample_id) AS finished"),
        expr(f"sum(if({_HAS_COUNTS}, total_reads, 0)) AS total_reads"),
        expr(f"sum(if({_HAS_COUNTS}, mapped_reads, 0)) AS mapped_reads"),
        expr("count_if(fastqc_fail > 0) AS qc_failed_runs"),
    )
    return totals.join(
        exact_medians(stacked, group_keys, "insert_size_mean"), group_keys, "left"
    ).selectExpr(
        *group_keys,
        "runs",
        "finished",
        "total_reads",
        "mapped_reads",
        f"{rate_sql('mapped_reads')} AS mapping_rate",
        "median AS median_insert_size",
        "qc_failed_runs",
    )


def find_lowest_mapping_rates(records: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` non-empty runs with the lowest mapping rate in each ``study``.

    Each task applies the limit locally before the shuffle.
    """
    rank_sql = "row_number() OVER (PARTITION BY study ORDER BY mapping_rate, sample_id) AS place"
    return (
        records.filter("mapping_rate IS NOT NULL AND total_reads > 0")
        .selectExpr(
            "study", rank_sql, "sample_id", "sample_name", "mapping_rate", "total_reads"
        )
        .filter(col("place") <= limit)
    )


def find_study_outliers(records: DataFrame) -> DataFrame:
    """Find metric values that are outliers within their ``study``, using the modified z-score."""
    group_keys = ["study", "metric"]
    metrics = records.unpivot(
        ["sample_id", "study"], list(OUTLIER_METRICS), "metric", "metric_value"
    )
    values = checkpoint(metrics.filter("metric_value IS NOT NULL"))
    medians = exact_medians(values, group_keys, "metric_value").filter(
        f"group_rows >= {MIN_STUDY_RUNS}"
    )
    with_medians = values.join(
        broadcast_if_small(medians.selectExpr(*group_keys, "median AS study_median")),
        group_keys,
    )
    median_abs_deviations = exact_medians(
        with_medians, group_keys, "abs(metric_value - study_median)"
    )
    return (
        with_medians.join(broadcast_if_small(median_abs_deviations), group_keys)
        .selectExpr(
            "sample_id",
            "metric",
            "study",
            "metric_value",
            "study_median",
            "median AS mad",
            f"try_divide({_MAD_SCALE_FACTOR}D * (metric_value - study_median), median) AS score",
        )
        .filter(f"abs(score) > {OUTLIER_Z_THRESHOLD}")
    )
