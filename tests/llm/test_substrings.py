"""Test substring deduplication against a brute-force lookup of every sliding window."""

import math
import random

import pytest

from readloom.llm.substrings import (
    drop_repeated_passages,
    find_duplicate_factors,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
    split_words,
    words,
)


def expected_removed_positions(rows: list[tuple], window_size: int) -> list[set[int]]:
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    doc_windows = [
        (
            sort_key,
            [
                b" ".join(doc_words[i : i + window_size])
                for i in range(len(doc_words) - window_size + 1)
            ],
        )
        for sort_key, doc_words in tokenized_docs
    ]
    first_seen = {
        window: sort_key
        for sort_key, windows in sorted(doc_windows, reverse=True)
        for window in windows
    }
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if first_seen[window] < sort_key
            for offset in range(window_size)
        }
        for sort_key, windows in doc_windows
    ]


def assert_matches_brute_force(spark, rows, window_size, **options):
    expected = [
        (
            doc_id,
            tuple(
                word for pos, word in enumerate(split_words(text)) if pos not in removed
            ),
            tuple(sorted(removed)),
        )
        for (doc_id, text), removed in zip(
            rows, expected_removed_positions(rows, window_size)
        )
    ]
    actual = [
        (
            doc_id,
            tuple(split_words(text)),
            tuple(pos for span in spans for pos in range(*span)),
        )
        for doc_id, text, spans in remove_repeated_passages(
            create_corpus_df(spark, rows), window_size, **options
        ).collect()
    ]
    assert any(removed for *_, removed in expected) and row_multiset(
        actual
    ) == row_multiset(expected)


def generate_overlapping_docs(count: int) -> list[tuple[int, str]]:
    """Generate documents by concatenating passages from one source text, many just under or over 50 words."""
    rng = random.Random(0)
    source_words = words("source", 900)
    rows = []
    for doc_id in rng.sample(range(1_000), count):
        starts = rng.choices(range(850), k=3)
        passages = [
            source_words[start : start + rng.choice([20, 49, 50, 51, 70])]
            + words(start, start % 3)
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\n", " \t "]).join(
                    word for passage in passages for word in passage
                ),
            )
        )
    return rows


@pytest.mark.parametrize("dictionary_words", [100_000, 300])
def test_edge_case_and_overlapping_docs_with_and_without_anchor_skew(
    spark, dictionary_words
):
    rows = [
        *edge_case_rows(),
        *generate_overlapping_docs(70),
        (7_000, "again " * 50 + "and again"),
    ]
    rows += [(n, generate_text("copy", 70)) for n in range(2_000, 2_040)]
    assert_matches_brute_force(spark, rows, 50, dictionary_words=dictionary_words)


@pytest.mark.parametrize("size", [1, 9])
def test_heavily_overlapping_docs_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(30))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, size)


def test_every_factor_matches_passage_in_earlier_document(spark):
    rows = generate_overlapping_docs(50)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    covered_positions = {doc_id: set() for doc_id, _ in rows}
    for doc_id, start, length, source_id, source_start in find_duplicate_factors(
        create_corpus_df(spark, rows)
    ).collect():
        assert source_id < doc_id and length >= 50
        assert (
            words_by_doc[doc_id][start : start + length]
            == words_by_doc[source_id][source_start : source_start + length]
        )
        covered_positions[doc_id] |= set(range(start, start + length))
    assert list(covered_positions.values()) == expected_removed_positions(rows, 50)


def test_drop_repeated_passages_preserves_whitespace_and_drops_emptied_rows(spark):
    passage = generate_text("passage", 55)
    texts = [
        passage,
        f"Tête\n\n{passage}\nfoot  note\n",
        f" {passage} ",
        None,
        "",
        f"start {passage}",
    ]
    docs_df = create_corpus_df(spark, enumerate(texts)).selectExpr(
        "*", "-1L AS n_chars"
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(deduplicated_df.select("doc_id", "text", "n_chars").collect()) == [
        (0, passage, -1),
        (1, "Tête\n\nfoot  note\n", 17),
        (3, None, -1),
        (4, "", -1),
        (5, "start", 5),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
