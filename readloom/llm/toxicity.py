"""Linear toxicity classifier over character n-grams scaled by naive Bayes ratios (Wang and Manning 2012).

Each feature is a binary n-gram indicator multiplied by the n-gram's log-count ratio between toxic and clean texts.
The ratios favour discriminative n-grams, and logistic regression then corrects for correlation between them.
Scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log
from pyspark.sql.types import StructType

from readloom.execution import stage
from readloom.llm.kernels import (
    chunked_udf,
    iter_chunk_slices,
    to_code_points,
    map_characters,
    find_run_starts,
)
from readloom.llm.texts import sanitize_text
from readloom.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 4_096
THRESHOLD = 0.5
_NGRAM_ORDERS = range(3, 7)
_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 1.0
# Critical value of the G-test at p = 0.01.
_CHI_SQUARED_THRESHOLD = 6.63
_CHUNK_BYTES = 1 << 19
_SPARSE_VECTOR_TYPE = np.int8(0)
_TRAINING_SCHEMA = StructType().add("label", "integer").add("features", VectorUDT())


def _normalize_char(character: str) -> int:
    return ord(" " if character.isspace() else character.lower()[0])


def _extract_ngram_buckets(
    texts: list[str], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash bucket) pairs, filtered by ``bucket_mask`` if given."""
    code_points, offsets = to_code_points([f" {text} " for text in texts])
    chars = map_characters(code_points, _normalize_char, np.uint32)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    hashes = np.ones(len(chars) + 1, np.uint32)
    pairs = []
    for order in range(1, _NGRAM_ORDERS.stop):
        hashes = (hashes[:-1] ^ chars[order - 1 :]) * _HASH_MULTIPLIER
        if order in _NGRAM_ORDERS:
            buckets = hashes >> np.uint32(32 - _BUCKET_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask[buckets])
            )
            starts = starts[text_indices[starts] == text_indices[starts + order - 1]]
            pairs.append(
                text_indices[starts].astype(np.int64) << _BUCKET_BITS | buckets[starts]
            )
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[find_run_starts(pairs)], 1 << _BUCKET_BITS)


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in _rechunk_batches(batches):
        text_indices, buckets = _extract_ngram_buckets(batch["text"].to_pylist())
        np.add.at(
            counts.ravel(),
            batch["label"].to_numpy()[text_indices] << _BUCKET_BITS | buckets,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


@dataclass
class _Features:
    """The hash buckets selected as features, in ascending order, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        bucket_mask = np.zeros(1 << _BUCKET_BITS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of ``texts`` in COO format: row indices, column indices and values."""
        row_indices, buckets = _extract_ngram_buckets(texts, self._wanted)
        col_indices = np.searchsorted(self.buckets, buckets)
        return row_indices, col_indices, self.ratios[col_indices]

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of labelled texts to labelled MLlib sparse vectors."""
        for batch in _rechunk_batches(batches):
            row_indices, col_indices, values = self.of(batch["text"].to_pylist())
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            scalar_fields = [
                np.full(len(batch), value)
                for value in (_SPARSE_VECTOR_TYPE, np.int32(len(self.buckets)))
            ]
            list_fields = [
                pa.ListArray.from_arrays(offsets, flat)
                for flat in (col_indices.astype(np.int32), values)
            ]
            vectors = pa.StructArray.from_arrays(
                [*scalar_fields, *list_fields], VectorUDT.sqlType().names
            )
            yield pa.record_batch([batch["label"], vectors], _TRAINING_SCHEMA.names)


def _select_features(examples: DataFrame, max_features: int) -> _Features:
    partial_counts = examples.mapInArrow(
        _count_buckets, "bucket long, clean int, toxic int"
    )
    counts = stage(
        partial_counts.groupBy("bucket").agg(
            expr("sum(clean) AS clean"), expr("sum(toxic) AS toxic")
        )
    )
    total_clean, total_toxic = (
        max(total or 0, 1)
        for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    toxic_prior = total_toxic / (total_clean + total_toxic)
    # Smooth in proportion to the class totals, so that an unseen n-gram has a log ratio of 0.
    toxic = col("toxic") + 2 * _SMOOTHING * toxic_prior
    clean = col("clean") + 2 * _SMOOTHING * (1 - toxic_prior)
    toxic_lift = log(toxic / (toxic + clean) / toxic_prior)
    clean_lift = log(clean / (toxic + clean) / (1 - toxic_prior))
    scored_df = counts.select(
        "bucket",
        (toxic_lift - clean_lift).alias("ratio"),
        (2 * (toxic * toxic_lift + clean * clean_lift)).alias("g"),
    )
    selected_df = (
        scored_df.filter(col("g") >= _CHI_SQUARED_THRESHOLD)
        .orderBy(desc("g"), "bucket")
        .limit(max_features)
    )
    table = selected_df.toArrow().sort_by("bucket")
    return _Features(table["bucket"].to_numpy(), table["ratio"].to_numpy())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over at most ``MAX_FEATURES`` scaled n-grams."""

    features: _Features
    weights: np.ndarray
    intercept: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_indices, col_indices, values = self.features.of(texts.to_pylist())
        margins = self.intercept + np.bincount(
            row_indices, values * self.weights[col_indices], len(texts)
        )
        return pa.array((1 + np.tanh(margins / 2)) / 2)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""
        return chunked_udf(self._scores, "double", _CHUNK_BYTES)(sanitize_text(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Rows with a null label or id are dropped, and examples are deduplicated. ``penalty`` is the L2 regularisation
    strength relative to the summed loss. If no n-gram is selected, as with no labels or a single class, every text
    scores the smoothed fraction of toxic examples, which is below the threshold if there are none.
    """
    binary_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    examples = sample_labelled_docs(docs, "toxic", max_rows, binary_labels)
    num_toxic, num_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    features = _select_features(
        examples, max_features if num_toxic and num_clean else 0
    )
    if not len(features.buckets):
        return ToxicityModel(
            features, np.zeros(0), float(np.log((num_toxic + 0.5) / (num_clean + 1)))
        )

    # Standardisation would undo the scaling by log-count ratios.
    estimator = LogisticRegression(
        regParam=penalty / (num_toxic + num_clean),
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    lr_model = estimator.fit(
        stage(examples.mapInArrow(features.vectors, _TRAINING_SCHEMA))
    )
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` per row, using only its text. Scores at or above ``threshold`` are toxic."""
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
