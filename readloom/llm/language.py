"""Language identification by word-first backoff (Jauhiainen, Linden and Jauhiainen 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean score of its known character n-grams, using the largest n that has a match. The predicted
language is the one with the highest total score over all words in the text. Prediction requires no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, struct

from readloom.execution import stage
from readloom.llm.kernels import (
    chunked_udf,
    iter_chunk_slices,
    to_code_points,
    map_characters,
    repeat_range_ids,
    concat_ranges,
    make_span_hasher,
)
from readloom.llm.texts import prevent_inlining, sanitize_text
from readloom.llm.training import sample_labelled_docs

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MAX_ENTRIES = 500_000
MIN_SCORE = 0.5
_WHOLE_WORD_ORDER = 0
_BACKOFF_ORDERS = (_WHOLE_WORD_ORDER, 5, 4, 3, 2, 1)
# Log frequency assigned to a feature not seen in a language. Model entries store their gain over this baseline.
_UNSEEN_LOG_PROB = np.log(1e-7)
_WORD_SEPARATOR = ord(" ")


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase words (runs of letters and marks), space-padded on both sides."""

    def __init__(self, texts: list[str]):
        code_points, offsets = to_code_points([f" {text} " for text in texts])
        normalized = map_characters(code_points, _normalize_char, np.uint32)
        boundaries = np.flatnonzero(np.diff(normalized != _WORD_SEPARATOR))
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2] + 2
        self._hash = make_span_hasher(normalized)
        self.per_text = np.diff(np.searchsorted(self._starts, offsets))
        self.hashes = self._hash(self._starts, self._stops)

    def features(
        self, word_indices: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word or n-gram hashes of the selected words, and each hash's position in ``word_indices``."""
        if order == _WHOLE_WORD_ORDER:
            return self.hashes[word_indices].view(np.int64), np.arange(
                len(word_indices)
            )
        # Skip the padding for unigrams, since a single space carries no signal.
        margin = int(order == 1)
        starts = self._starts[word_indices] + margin
        counts = np.maximum(self._stops[word_indices] - margin - starts - order + 1, 0)
        ngram_starts = concat_ranges(starts, counts)
        return self._hash(ngram_starts, ngram_starts + order).view(
            np.int64
        ), repeat_range_ids(counts)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and codes mapping every key to its distinct value."""
    codes, uniques = pd.factorize(keys)
    unique_indices = np.empty(len(uniques), np.intp)
    unique_indices[codes] = np.arange(len(keys))
    return unique_indices, codes


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    language_to_id = {
        language: language_id for language_id, language in enumerate(languages)
    }
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        words = _TokenizedTexts(chunk["text"].to_pylist())
        language_ids = np.repeat(
            [language_to_id[label] for label in chunk["label"].to_pylist()],
            words.per_text,
        )
        unique_indices, codes = _factorize_keys(
            words.hashes + language_ids.astype(np.uint64)
        )
        for order in _BACKOFF_ORDERS:
            features, word_ids = words.features(unique_indices, order)
            features_pdf = pd.DataFrame(
                {
                    "feature": features,
                    "language": language_ids[unique_indices][word_ids],
                    "n": np.bincount(codes)[word_ids],
                }
            )
            counts_pdf = features_pdf.groupby(
                ["feature", "language"], as_index=False, sort=False
            ).sum()
            yield pa.RecordBatch.from_pandas(
                counts_pdf.assign(order=order), preserve_index=False
            )


def _score_words(
    words: _TokenizedTexts, word_indices: np.ndarray, entries: dict, languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores and a mask of the words with at least one known feature."""
    scores = np.zeros((languages, len(word_indices)))
    is_known = np.zeros(len(word_indices), bool)
    for order in _BACKOFF_ORDERS:
        (keys, language_ids, gains), unscored = entries[order], np.flatnonzero(
            ~is_known
        )
        features, word_ids = words.features(word_indices[unscored], order)
        match_starts = np.searchsorted(keys, features)
        counts = np.searchsorted(keys, features, "right") - match_starts
        n_known_features = np.bincount(word_ids[counts > 0])
        entry_indices = concat_ranges(match_starts, counts)
        word_ids = np.repeat(word_ids, counts)
        np.add.at(
            scores,
            (language_ids[entry_indices], unscored[word_ids]),
            gains[entry_indices] / n_known_features[word_ids],
        )
        is_known[unscored[word_ids]] = True
    return scores, is_known


def _predict(languages: list[str], entries: Broadcast, texts: pa.Array) -> pa.Array:
    strings = texts.to_pylist()
    words = _TokenizedTexts(strings)
    unique_indices, codes = _factorize_keys(words.hashes)
    scores, is_known = _score_words(
        words, unique_indices, entries.value, len(languages)
    )
    text_ids = repeat_range_ids(words.per_text)
    word_counts = np.maximum(words.per_text, 1)
    totals = np.stack(
        [
            np.bincount(text_ids, language_scores[codes], len(texts))
            for language_scores in scores
        ]
    )
    # Words in a text are not independent, so evidence is assumed to grow with the square root of the word count.
    posterior = 1 / np.exp((totals - totals.max(axis=0)) / np.sqrt(word_counts)).sum(
        axis=0
    )
    has_letters = np.array([any(map(str.isalpha, string)) for string in strings])
    predictions = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letters, totals.argmax(axis=0), len(languages))
    )
    confidence = (
        has_letters
        * posterior
        * np.bincount(text_ids, is_known[codes], len(texts))
        / word_counts
    )
    return pa.StructArray.from_arrays([predictions, confidence], ["lang_pred", "score"])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted language labels and, for each backoff order, a feature table sorted by hash."""

    languages: list[str]
    entries: Broadcast

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a ``(lang_pred, score)`` struct.

        The score, from 0 to 1, is the language's posterior times the fraction of words with a known feature.
        Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model is empty.
        """
        kernel = partial(_predict, self.languages or [UNDETERMINED], self.entries)
        return chunked_udf(kernel, "lang_pred string, score double")(
            sanitize_text(text)
        )


def fit_language_model(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_entries: int = MAX_ENTRIES
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_rows`` documents, sampled evenly across languages.

    Rows with a null id or language are dropped, and duplicates count once. The model is broadcast and keeps the
    ``max_entries`` most frequent (feature, language) pairs.
    """
    sample_df = sample_labelled_docs(
        docs.withColumn("lang", col("lang").cast("string")),
        "lang",
        max_rows,
        balanced=True,
    )
    languages = sorted(
        row.label for row in sample_df.select("label").distinct().collect()
    )
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_features, languages),
        "feature long, language long, n long, order long",
    )
    counts_df = stage(
        partial_counts_df.groupBy("order", "feature", "language").agg(
            F.sum("n").alias("n")
        )
    )
    totals_df = broadcast(
        counts_df.groupBy("order", "language").agg(F.sum("n").alias("total"))
    )
    gains_df = counts_df.join(totals_df, ["order", "language"]).withColumn(
        "gain", expr(f"ln(n / total) - ({_UNSEEN_LOG_PROB})")
    )
    top_entries_df = (
        gains_df.where("gain > 0")
        .orderBy(desc("gain"), "order", "feature", "language")
        .limit(max_entries)
    )
    table = (
        top_entries_df.drop("n", "total")
        .toArrow()
        .sort_by([("feature", "ascending"), ("language", "ascending")])
    )
    orders, *columns = (
        table[name].to_numpy() for name in ("order", "feature", "language", "gain")
    )
    entries = {
        order: [column[orders == order] for column in columns]
        for order in _BACKOFF_ORDERS
    }
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(entries))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, predicted from ``text``. Other columns are ignored."""
    return docs.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns.

    If the model has no languages, only texts without any letters are filtered out.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("doc"), prevent_inlining(model.predict()).alias("guess")
    )
    return scored_df.where(
        f"guess.lang_pred != '{UNDETERMINED}' AND guess.score >= {min_score}"
    ).select("doc.*")
