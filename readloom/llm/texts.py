"""Column expressions and row key helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["doc_order", "text_hash"]
_MAX_DOC_ID = 2**63 - 1


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of optimizer rewrites.

    A named column does not guarantee this: predicate pushdown would inline its definition into every lambda that
    references it, where it would be evaluated once per array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add the ``ROW_KEY`` columns.

    The key is never null, sorts by ``doc_id`` with nulls last, and distinguishes different texts with the same
    id. The struct prevents name collisions between the caller's columns and intermediate columns.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_order"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
        struct("*").alias("doc"),
    )


def doc_id_from_row_key() -> Column:
    """Recover the original ``doc_id`` from the ``ROW_KEY`` columns."""
    return nullif(col("doc_order"), lit(_MAX_DOC_ID))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of inlining and re-evaluating it."""
    return explode(array(value))


def replace_doc_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, overwriting its text and ``n_chars`` (if present) where ``text`` is not null."""
    doc_schema = df.schema["doc"].dataType
    updates = {"text": text}
    if "n_chars" in doc_schema.names:
        updates["n_chars"] = length(text).cast(doc_schema["n_chars"].dataType)
    doc = col("doc")
    return df.select(
        *(
            (
                coalesce(updates[name], doc[name]) if name in updates else doc[name]
            ).alias(name)
            for name in doc_schema.names
        )
    )
