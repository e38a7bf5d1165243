"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "an", "er", "ing", "ou", "st", "ea", "wh", "ble", "ly", "nd", "or"],
    "de": ["sch", "ung", "ein", "keit", "ä", "ü", "ver", "ge", "tz", "ach", "en", "ß"],
    "ru": ["ст", "но", "ов", "ни", "ра", "ко", "ли", "пр", "ет", "ый", "же", "да"],
}
# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "score",
    "ids",
    "spans",
    "fingerprint",
    "label",
    "doc_order",
    "count",
    "start",
    "cut",
    "odd.name",
)


def words(seed: object, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed: object, word_count: int, lang: str = "en") -> str:
    return " ".join(words(seed, word_count, lang))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, duplicates, unusual whitespace and Unicode, and one very long text."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "1234 5678 !?",
        "no break space\x1cand\x85more \0 here",
        "İstanbul ẞ ǅ 日本語 👩‍👩‍👧 é <|endoftext|>",
        "again " * 300,
        "line one\nline one\n\n \nline one\r\nLINE ONE # * $",
        generate_text("long", 200_000),
    ]
    rows = list(enumerate(texts, 1_000_000))
    return [
        *rows,
        (-5, generate_text(5, 80)),
        (-5, generate_text(5, 80)),
        (-5, generate_text(6, 80)),
        (None, generate_text(5, 80)),
        (None, None),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra string columns and the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *conflicting_columns)
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
