"""Strict text parsing. Spark's built-in trim is too limited and its casts too lenient for the input files."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, when


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def split_tsv_line(line: Column | str) -> Column:
    """Split on tabs, keeping empty fields. Quotes are treated as literal characters."""
    return split(line, "\t")


def try_parse_integer(text: Column) -> Column:
    """Parse a signed decimal integer, returning null if it is malformed or overflows 64 bits."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def try_parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent. Anything else, including 'NaN', is null."""
    pattern = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
    return when(text.rlike(pattern), text.try_cast("double"))
