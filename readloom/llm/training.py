"""Holdout split and size-limited sampling of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from readloom.execution import broadcast_if_small, stage
from readloom.llm.texts import sanitize_text

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the evaluation fold, which holds a fifth of all ids. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _sample_labels(labels: DataFrame, max_rows: int, balanced: bool) -> DataFrame:
    sort_key = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double")
    labels = labels.dropna().distinct()
    if balanced:
        labels = labels.join(
            broadcast_if_small(labels.groupBy("label").count()), "label"
        )
        sort_key *= col("count")
    return (
        labels.orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )


def sample_labelled_docs(
    docs: DataFrame,
    label: str,
    max_rows: int,
    labels: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(text, label)`` rows by a hash of the id, and stage the result.

    The column named by ``label`` is read from ``labels`` if given, otherwise from ``docs``. Rows with a null id or
    label are never sampled. An id with multiple labels can be sampled once per label, and an id with multiple texts
    uses ``max(text)``. If ``balanced``, all labels are sampled at equal frequency, subject to the rows available.
    Only the sampled ids are broadcast, so the corpus is not shuffled.
    """
    label_col = col(label).alias("label")
    sampled_labels = broadcast(
        _sample_labels(
            (docs if labels is None else labels).select("doc_id", label_col),
            max_rows,
            balanced,
        )
    )
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        *([label_col] if labels is None else [])
    )
    sampled_docs = texts.join(
        sampled_labels, [name for name in ("doc_id", "label") if name in texts.columns]
    )
    examples = (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
    return stage(
        examples.distinct().repartition(
            docs.sparkSession.sparkContext.defaultParallelism
        )
    )
