"""Build the 21-field run summary record from per-run metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, struct

from readloom.execution import checkpoint, run_concurrently
from readloom.operators.alignment_stats import (
    summarise_contig_counts,
    contig_tallies,
    insert_statistics,
    summarise_records,
)
from readloom.operators.read_checks import STATUSES
from readloom.schemas import RECORD_FIELDS

# Map each count field to its flag category, and each rate field to its numerator.
RECORD_COUNTS = {
    "total_reads": "total",
    "mapped_reads": "primary_mapped",
    "properly_paired_reads": "properly_paired",
    "duplicate_reads": "primary_duplicates",
    "singletons": "singletons",
}
RECORD_RATES = {
    "mapping_rate": "mapped_reads",
    "properly_paired_rate": "properly_paired_reads",
    "duplicate_rate": "duplicate_reads",
    "singleton_rate": "singletons",
}


def rate_sql(count_col: str) -> str:
    """Return SQL that divides ``count_col`` by ``total_reads``, giving 0 for a run with no reads."""
    return f"if(total_reads = 0, 0D, {count_col} / nullif(total_reads, 0))"


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the record's four rate columns."""
    return counts.selectExpr(
        "*",
        *(
            f"{rate_sql(count_col)} AS {rate_col}"
            for rate_col, count_col in RECORD_RATES.items()
        ),
    )


@dataclass(frozen=True)
class RunStatistics:
    """Alignment aggregates for reports and records: per-run metrics (``figures``) and ``contig_tallies``."""

    figures: DataFrame
    contig_tallies: DataFrame

    @classmethod
    def measure(cls, alignments: DataFrame, runs: DataFrame) -> "RunStatistics":
        """Aggregate the alignments of ``runs`` and checkpoint the results. Runs with none still get a metrics row."""
        metrics = runs.select("run_id")
        for aggregate_fn in (summarise_records, insert_statistics):
            metrics = metrics.join(aggregate_fn(alignments), "run_id", "left")
        contig_counts = contig_tallies(alignments)
        return cls(
            *run_concurrently(
                runs.sparkSession,
                lambda: checkpoint(metrics),
                lambda: checkpoint(contig_counts),
            )
        )

    def record_figures(self) -> DataFrame:
        """Return the metrics with columns renamed to match the record schema."""
        count_exprs = [
            f"passed.{category} AS {field}" for field, category in RECORD_COUNTS.items()
        ]
        metrics = self.figures.selectExpr(
            "run_id",
            *count_exprs,
            "average_read_length",
            "insert_size_mean",
            "insert_size_sd",
        )
        return metrics.join(
            summarise_contig_counts(self.contig_tallies), "run_id", "left"
        )


def count_qc_statuses(qc_results: DataFrame, mate: int = 1) -> DataFrame:
    """Count one mate's QC checks by status for each run, setting ``qc_error`` if its archive is unreadable."""
    return (
        qc_results.filter(col("mate") == mate)
        .groupBy("run_id")
        .agg(
            *(
                expr(f"count_if(status = '{status}') AS fastqc_{status.lower()}")
                for status in STATUSES
            ),
            expr(
                f"if(bool_or(status IS NULL), 'the QC archive of mate {mate} is unreadable', NULL) AS qc_error"
            ),
        )
    )


def build_run_records(runs: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Build one timestamped record per row of ``runs``, checkpointed so the timestamp stays fixed.

    ``runs`` and ``metric_dfs`` must each have at most one row per ``run_id``, and together supply every field
    except the rates. Missing counts default to 0 and missing statistics stay null.
    """
    for metric_df in metric_dfs:
        runs = runs.join(metric_df, "run_id", "left")
    count_cols = [
        name for name, data_type in RECORD_FIELDS.items() if data_type == "bigint"
    ]
    records = with_rates(runs.fillna(0, count_cols)).selectExpr(
        "*",
        "run_id AS sample_id",
        "unix_micros(current_timestamp()) / 1e6 AS timestamp",
    )
    return checkpoint(records.select(*RECORD_FIELDS))


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return ``(sample_id, rule)`` for each completeness or consistency rule that a record violates."""
    optional_fields = ("average_read_length", "insert_size_mean", "insert_size_sd")
    rules = {
        "missing_field": " OR ".join(
            f"{name} IS NULL" for name in RECORD_FIELDS if name not in optional_fields
        ),
        "count_order": (
            "mapped_reads > total_reads OR duplicate_reads > total_reads "
            "OR CAST(properly_paired_reads AS decimal(20)) + singletons > mapped_reads"
        ),
        "rate": " OR ".join(
            f"abs({rate_col} - {rate_sql(count_col)}) > 1e-9"
            for rate_col, count_col in RECORD_RATES.items()
        ),
        "contig_total": "idxstats_total_mapped < mapped_reads",
        "empty_run": "total_reads = 0",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return records.selectExpr(
        "sample_id", f"explode(array({violations_sql})) AS rule"
    ).filter("rule IS NOT NULL")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest accepted record for each run, breaking ties by earliest ``modified_at``, then file name."""
    sort_key = "struct(timestamp IS NULL, -timestamp, modified_at, file_name)"
    latest_record = min_by(struct(*records.columns), expr(sort_key)).alias("winner")
    return records.groupBy("sample_id").agg(latest_record).select("winner.*")
