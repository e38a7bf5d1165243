"""Predicates on the ``flag`` column of alignment records."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The flag bits of the SAM format.
PAIRED = 0x1
PROPER_PAIR = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
FIRST_MATE = 0x40
SECOND_MATE = 0x80
SECONDARY = 0x100
QC_FAILED = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800

NOT_PRIMARY = SECONDARY | SUPPLEMENTARY


def flag_filter_sql(has: int = 0, lacks: int = 0) -> str:
    """Build a SQL predicate matching records with all bits of ``has`` set and all bits of ``lacks`` unset."""
    return f"(flag & {has | lacks} = {has})"


def mate_number() -> Column:
    """Return 2 for the second mate of a pair, otherwise 1."""
    return expr(f"if({flag_filter_sql(SECOND_MATE)}, 2, 1)")
