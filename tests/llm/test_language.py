"""Test language identification against a per-word reference backoff implementation and on unseen documents."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from readloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from readloom.llm.training import sample_labelled_docs
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
)

TRAINING_ROWS = [
    (n, generate_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    dirty_rows = [
        (100, generate_text(0, 9), None),
        (None, generate_text(1, 9), "xx"),
        (101, None, "en"),
        TRAINING_ROWS[0],
    ]
    return fit_language_model(
        create_corpus_df(spark, TRAINING_ROWS + dirty_rows, "lang")
    )


def features(word: str, order: int) -> list[str]:
    padded = word if order == 1 else f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def test_scores_match_reference_backoff(spark, model):
    orders = (0, 5, 4, 3, 2, 1)
    counts = defaultdict(Counter)
    for _, text, lang in TRAINING_ROWS:
        for order in orders:
            counts[order, lang].update(
                feature for word in text.split() for feature in features(word, order)
            )

    def score_feature(feature: str, lang_counts: Counter) -> float:
        return (
            math.log(lang_counts[feature] / lang_counts.total() / 1e-7)
            if lang_counts[feature]
            else 0
        )

    texts = [
        "th",
        "xxthxx",
        "a",
        "qqq",
        "thanung стthан",
        "en an qqq",
        "Sch-Th, ING!",
        "xtx xnx",
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(
            create_corpus_df(spark, enumerate(texts)), model
        ).collect()
    }
    for n, text in enumerate(texts):
        doc_words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        totals, known_word_count = dict.fromkeys(sorted(SYLLABLES), 0), 0
        for word in doc_words:
            for order in orders:
                if known_features := [
                    f
                    for f in features(word, order)
                    if any(f in counts[order, lang] for lang in totals)
                ]:
                    for lang in totals:
                        totals[lang] += fmean(
                            score_feature(feature, counts[order, lang])
                            for feature in known_features
                        )
                    known_word_count += 1
                    break
        best_lang = max(totals, key=totals.get)
        posterior = 1 / sum(
            math.exp((total - totals[best_lang]) / math.sqrt(len(doc_words)))
            for total in totals.values()
        )
        assert predictions[n][1:] == (
            best_lang,
            pytest.approx(posterior * known_word_count / len(doc_words)),
        )


def test_identifies_short_unseen_texts_regardless_of_label(spark, model):
    expected = dict(enumerate([*SYLLABLES] * 50))
    docs_df = create_corpus_df(
        spark,
        [(n, generate_text(("new", n), 4, lang), "en") for n, lang in expected.items()],
        "lang",
    )
    assert dict(identify_languages(docs_df, model).drop("score").collect()) == expected


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    predictions = identify_languages(
        create_corpus_df(spark, edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert row_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == row_multiset(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_filter_preserves_identified_rows_and_drops_unknown_scripts(spark, model):
    docs_df = create_corpus_df(
        spark,
        enumerate(
            [
                generate_text(0, 40),
                generate_text(1, 40, "ru"),
                "日本語 の 文",
                "42",
                None,
            ]
        ),
    )
    assert row_multiset(filter_identified_languages(docs_df, model)) == row_multiset(
        docs_df.filter("doc_id < 2")
    )


def test_balanced_sample_respects_size_limit_and_represents_rare_language(spark):
    rows = [
        (n, generate_text(n, 3), "de" if n % 50 == 0 else "en") for n in range(3_000)
    ]
    docs_df = create_corpus_df(
        spark, rows + [(0, generate_text(n, 4), "de") for n in range(500)], "lang"
    )
    label_counts = Counter(
        row.label
        for row in sample_labelled_docs(docs_df, "lang", 60, balanced=True).collect()
    )
    assert label_counts.total() == 60 and label_counts["de"] >= 20


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = create_corpus_df(spark, [], "lang")
    docs_df = create_corpus_df(spark, [(1, "word"), (2, "42")])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert sorted(identify_languages(docs_df, model).collect()) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [
        row.doc_id for row in filter_identified_languages(docs_df, model).collect()
    ] == [1]
