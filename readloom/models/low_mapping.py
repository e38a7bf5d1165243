"""Logistic regression model that predicts a low mapping rate from a run's pre-alignment metrics."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from readloom.execution import checkpoint

PREDICTORS = ["fastqc_pass", "fastqc_warn", "fastqc_fail", "average_read_length"]
LOW_MAPPING_THRESHOLD = 0.9


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*PREDICTORS)))


def label_runs(records: DataFrame) -> DataFrame:
    """Drop records with a missing predictor or mapping rate, and add the ``is_low`` label."""
    complete_df = records.dropna(subset=[*PREDICTORS, "mapping_rate"])
    return complete_df.withColumn("is_low", col("mapping_rate") < LOW_MAPPING_THRESHOLD)


def fit_low_mapping_model(labelled_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model, or return None if the input is empty. Identical examples are aggregated into one weighted row."""
    weighted_df = checkpoint(
        labelled_df.groupBy(*PREDICTORS, expr("double(is_low) AS label")).count()
    )
    if weighted_df.isEmpty():
        return None
    return LogisticRegression(weightCol="count", regParam=1e-4, family="binomial").fit(
        _with_features(weighted_df)
    )


def with_probability(runs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted ``probability`` that each run has a low mapping rate."""
    scored_df = model.transform(_with_features(runs))
    return scored_df.select(
        *runs.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
