"""Test text statistics against a Python reference, and learned decision lists against the ground-truth rules."""

import random
from collections import Counter

import pytest

from readloom.llm.decision_lists import DecisionList, learn_decision_list
from readloom.llm.quality_rules import fit_quality_rules, apply_quality_rules
from tests.llm.corpus import (
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
    split_words,
    words,
)

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_statistics(text: str | None) -> tuple:
    doc_words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        len(doc_words),
        len(b"".join(doc_words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    distinct_words = [f"w{n}" for n in range(60)]
    texts = [
        "".join(rng.choices(["a", "b ", "é ", "c\n", "|", "\t"], k=n * 3))
        for n in range(80)
    ]
    texts += [" ".join((distinct_words * 2)[:count]) for count in (49, 50, 80, 81)]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[80:84]] == [True, False, False, True]
    actual_df = apply_quality_rules(create_corpus_df(spark, rows), DecisionList([]))
    assert row_multiset(
        actual_df.filter("kept != base_failed").select("doc_id", *BASE_STAT_COLUMNS)
    ) == row_multiset(expected)


@pytest.mark.parametrize("noise", [0, 0.05])
def test_learner_recovers_ground_truth_rules_and_prunes_noise(noise):
    def should_reject(x, y, _):
        return x > 0.8 or (x <= 0.3 and y > 0.5)

    rng = random.Random(0)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(6_000)]
    rows = [
        (*point, should_reject(*point) != (rng.random() < noise))
        for point in points[:3_000]
    ]
    decision_list = learn_decision_list("xyz", rows)
    assert (
        decision_list == learn_decision_list("xyz", rows[::-1])
        and len(decision_list.rules) <= 4
    )

    def is_rejected(point):
        return any(
            all(
                condition.holds(point["xyz".index(condition.statistic)])
                for condition in rule
            )
            for rule in decision_list.rules
        )

    assert (
        sum(is_rejected(point) == should_reject(*point) for point in points[3_000:])
        >= 0.985 * 3_000
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, True)] * 5,
        [(1.0, False), (2.0, False)],
        [(1.0, True), (1.0, False)] * 9,
    ],
)
def test_non_separable_examples_produce_no_rules(rows):
    assert learn_decision_list("x", rows).rules == []


def test_learned_rules_reject_unseen_low_quality_docs_without_python_udf_or_shuffle(
    spark, capsys
):
    corruptions = {
        0: lambda word: f"{word}###",
        1: str.upper,
        2: lambda word: f"{word} {len(word) * 7919}",
    }
    rows = [
        (n, " ".join(map(corruptions.get(n % 10, str), words(n, 60 + n % 200))))
        for n in range(600)
    ]
    labels = [(n, int(n % 10 > 2)) for n in range(300)] + [(None, 0), (5, None), (3, 1)]
    rules = fit_quality_rules(
        create_corpus_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    actual_df = apply_quality_rules(
        spark.createDataFrame(rows[300:], "doc_id long, text string"), rules
    )
    assert all(
        row.kept == (row.rule is None) == (row.doc_id % 10 > 2)
        for row in actual_df.collect()
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_only_base_rules_apply_without_labels(spark):
    rules = fit_quality_rules(
        create_corpus_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert apply_quality_rules(create_corpus_df(spark, []), rules).collect() == []
    assert (
        apply_quality_rules(create_corpus_df(spark, [(1, generate_text(1, 70))]), rules)
        .first()
        .kept
    )
