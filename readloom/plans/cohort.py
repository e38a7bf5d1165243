"""Jobs that compare published records across runs to detect batch effects and anomalous runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from readloom.execution import create_empty_df
from readloom.models.isolation_forest import rank_anomalies
from readloom.models.low_mapping import (
    fit_low_mapping_model,
    label_runs,
    with_probability,
)
from readloom.models.quality_clusters import cluster_runs
from readloom.models.run_features import RunSpace
from readloom.operators.cohort import (
    find_lowest_mapping_rates,
    aggregate_by_sample,
    roll_up_by_study_and_instrument,
    find_study_outliers,
)
from readloom.plans.inputs import load_all_metric_files
from readloom.sinks.outputs import Outputs
from readloom.sources.manifest import deduplicate_manifest
from readloom.sources.records import published_records
from readloom.sources.site import Site

TRAINING_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)


def _load_records(spark: SparkSession, data_dir: str, out: str | None) -> DataFrame:
    return published_records(load_all_metric_files(Site(spark, data_dir), out))


def _load_records_with_study(
    spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    records = _load_records(spark, data_dir, out).withColumn("run_id", col("sample_id"))
    return Site(spark, data_dir).with_label(records, "study")


def sample_rollup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate runs by sample to report usable data volume and variation between runs."""
    return aggregate_by_sample(_load_records(spark, data_dir, out))


def study_instrument_rollup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report progress and mapping results per study and instrument, with subtotals."""
    runs = deduplicate_manifest(Site(spark, data_dir).manifest(), "study", "instrument")
    return roll_up_by_study_and_instrument(runs, _load_records(spark, data_dir, out))


def worst_runs_per_study(
    spark: SparkSession, data_dir: str, top_n: int = 3, out: str | None = None
) -> DataFrame:
    """List the runs with the lowest mapping rates in each study, as candidates for resequencing."""
    return find_lowest_mapping_rates(
        _load_records_with_study(spark, data_dir, out), top_n
    )


def run_metric_outliers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag runs whose rates or insert size are outliers within their study, and report the outlying metric."""
    return find_study_outliers(_load_records_with_study(spark, data_dir, out))


def run_anomaly_distance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the Mahalanobis distance of each run's metrics as a multivariate anomaly score."""
    return RunSpace.of(_load_records(spark, data_dir, out)).mahalanobis_distances()


def run_anomaly_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rank runs by anomaly score using an isolation forest, which handles multimodal data."""
    return rank_anomalies(_load_records(spark, data_dir, out))


def run_quality_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, out: str | None = None
) -> DataFrame:
    """Cluster runs by quality metrics to identify library types and problematic batches."""
    return cluster_runs(RunSpace.of(_load_records(spark, data_dir, out)), clusters)


def run_metric_components(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Project runs onto the first two principal components of their metrics."""
    return RunSpace.of(_load_records(spark, data_dir, out)).principal_components()


def predict_low_mapping(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a low-mapping classifier on QC results from before the cutoff, save it, and score the later runs."""
    labelled_runs = label_runs(_load_records(spark, data_dir, out))
    is_training = col("timestamp") < training_cutoff.timestamp()
    model = fit_low_mapping_model(labelled_runs.filter(is_training))
    if model is None:
        return create_empty_df(
            spark, "sample_id string, is_low boolean, probability double"
        )
    with Outputs.at(spark, out).snapshots("models/low_mapping").replace() as folder:
        model.save(folder)
    return with_probability(labelled_runs.filter(~is_training), model).select(
        "sample_id", "is_low", "probability"
    )
