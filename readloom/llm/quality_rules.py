"""Quality filtering with two fixed rules and a decision list learned from text statistics.

Statistics and rules are row-level built-in expressions, so no Python runs on the executors and the corpus is not
shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from readloom.llm.decision_lists import DecisionList, learn_decision_list
from readloom.llm.texts import WORD_PATTERN, let_bind, sanitize_text, split_words
from readloom.llm.training import sample_labelled_docs

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
_NGRAM_SIZE = 3
# Features for rule learning, each defined by its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _repeated_ngram_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate n-grams, given a sorted array of ``(window, start)``."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return (entry.window == get(ordered, i - 1).window) | (
            entry.window == get(ordered, i + 1).window
        )

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_repeated_words(windows: Column) -> Column:
    indexed_ngrams = transform(
        windows,
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    covered_count = let_bind(
        let_bind(sort_array(indexed_ngrams), _repeated_ngram_starts),
        _count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), covered_count).otherwise(
        0
    )


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    return transform(
        start_words,
        lambda _, i: concat_ws(" ", *(words[i + j] for j in range(_NGRAM_SIZE))),
    )


def _compute_text_counts(parts: Column) -> Column:
    # ``marks`` excludes ASCII lowercase letters and whitespace, so the regexes have much less text to scan.
    words = parts.words
    lines = parts.lines
    marks = parts.marks
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(marks, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let_bind(_word_ngrams(words), _count_repeated_words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
        "n_digits": regexp_count(marks, lit(r"\p{N}")),
        "n_punctuation": regexp_count(marks, lit(r"\p{P}")),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _parse_text(text: Column) -> Column:
    return struct(
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marks"),
    )


def compute_text_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each row's ``key``, the counts and ``RATIOS`` over its full text, and a ``base_failed`` flag.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once. All counts and ratios are zero for null or empty text. A text fails the
    base rules if it has fewer than 50 words, or if more than half of its words are in repeated trigrams.
    """
    counts_df = docs.select(
        key,
        inline(
            array(
                let_bind(let_bind(sanitize_text(), _parse_text), _compute_text_counts)
            )
        ),
    )
    ratios = {
        name: expr(f"{numerator} / greatest({denominator}, 1)")
        for name, (numerator, denominator) in RATIOS.items()
    }
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_df.withColumns({**ratios, "base_failed": expr(failure_condition)})


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Fit rules that reject documents labelled ``quality`` 0, using the statistics of at most ``max_rows`` documents.

    Null labels, null ids and texts that already fail the base rules are excluded. Duplicates count once.
    """
    stats_df = compute_text_statistics(
        sample_labelled_docs(docs, "quality", max_rows, labels), "label"
    )
    training_df = stats_df.filter("NOT base_failed").select(
        *RATIOS, ~col("label").cast("boolean")
    )
    return learn_decision_list(
        list(RATIOS), [tuple(row) for row in training_df.collect()]
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return :func:`compute_text_statistics` per row, plus the learned ``rule`` that rejects it (if any) and ``kept``.

    Duplicate rows and rows with a null id are evaluated like any other row. Other columns are ignored.
    """
    evaluated_df = compute_text_statistics(docs).withColumn(
        "rule", when(~col("base_failed"), rules.first_match())
    )
    return evaluated_df.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
