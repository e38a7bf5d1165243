"""Test the toxicity classifier on unseen texts. The insults are made-up words."""

import random

import numpy as np
import pytest

from readloom.llm.toxicity import _TRAINING_SCHEMA, fit_toxicity_model, score_toxicity
from tests.llm.corpus import edge_case_rows, row_multiset, create_corpus_df, words

INSULTS = ["zorkface", "grubmuk", "vipjix"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_document(seed: int, insult: str | None) -> str:
    doc_words = words(seed, 20 + seed % 100)
    if insult:
        doc_words.insert(random.Random(seed).randrange(len(doc_words)), insult)
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_document(n, INSULTS[n % 3] if n % 5 == 0 else None))
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (2, 1),
        (9_999, 1),
        (10**6, 0),
    ]
    return fit_toxicity_model(
        create_corpus_df(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_including_inflected_insults(spark, model):
    insult_variants = [None, "ZORKFACES", None, "ungrubmukly!", "vipjix"]
    docs_df = create_corpus_df(
        spark,
        [
            (n, generate_document(n, insult_variants[n % 5]))
            for n in range(1_000, 1_200)
        ],
    )
    assert all(
        row.predicted == bool(insult_variants[row.doc_id % 5])
        for row in score_toxicity(docs_df, model).collect()
    )


def test_features_are_binary_and_scaled_by_log_count_ratio(model):
    rows, _, values = model.features.of(["vipjix", "vipjix vipjix", "vip", "jix"])
    assert np.array_equal(values[rows == 0], values[rows == 1]) and values.min() > 3
    # N-grams must not cross document boundaries.
    assert np.count_nonzero(rows == 2) == len(model.features.of(["vip"])[0]) > 0


def test_training_and_scoring_features_match(spark, model):
    texts = ["", "a vipjix", "nothing", "grubmuk zorkface", ""]
    examples_df = spark.createDataFrame(
        list(enumerate(texts)), "label int, text string"
    ).coalesce(1)
    vectors = dict(
        examples_df.mapInArrow(model.features.vectors, _TRAINING_SCHEMA).collect()
    )
    rows, columns, values = model.features.of(texts)
    expected = np.zeros((len(texts), len(model.weights)))
    expected[rows, columns] = values
    assert np.array_equal(
        [vectors[row].toArray() for row in range(len(texts))], expected
    )


def test_detects_insult_at_end_of_very_long_text(spark, model):
    long_text = " ".join(words("long", 150_000))
    scores_df = score_toxicity(
        create_corpus_df(spark, [(0, long_text), (1, f"{long_text} grubmuk zorkface")]),
        model,
    )
    assert dict(scores_df.drop("score").collect()) == {0: 0, 1: 1}


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    predictions = score_toxicity(
        create_corpus_df(spark, edge_case_rows()), model
    ).collect()
    assert row_multiset(
        (row.doc_id, row.predicted) for row in predictions
    ) == row_multiset((doc_id, 0) for doc_id, _ in edge_case_rows())
    assert all(0 <= row.score < 0.5 for row in predictions)
    assert score_toxicity(create_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([(1, 1), (2, 1)], 2.5 / 3.5), ([(1, 0)], 0.5 / 2.5)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_corpus_df(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_toxicity(docs_df, model).collect()
    ] == pytest.approx([score] * 2)
