"""Expressions over the ``cigar`` column of alignment records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_add

from readloom.functions.flags import UNMAPPED, flag_filter_sql

_IS_VALID_CIGAR = r"cigar RLIKE r'\A(?:[0-9]{1,9}+[MIDNSHP=X])++\z'"
# Fast path: most CIGARs are a single match, so there is no need to iterate over the operations.
_IS_SINGLE_MATCH = r"cigar RLIKE r'\A[0-9]{1,9}M\z'"
_SINGLE_MATCH_LENGTH = "bigint(substring_index(cigar, 'M', 1))"
_OPERATIONS = """
    transform(regexp_extract_all(cigar, '[0-9]+.', 0),
              op -> struct(bigint(left(op, length(op) - 1)) AS n, right(op, 1) AS kind))
"""


def _sum_op_lengths_sql(cigar: str, operations: str) -> str:
    lengths = f"regexp_extract_all({cigar}, '([0-9]++)[{operations}]', 1)"
    return f"aggregate({lengths}, 0L, (total, n) -> total + bigint(n))"


def cigar_length(operations: str) -> Column:
    """Return the total length of the given operations, or null if the CIGAR is malformed."""
    single_match_sql = _SINGLE_MATCH_LENGTH if "M" in operations else "0L"
    sum_lengths_sql = _sum_op_lengths_sql("cigar", operations)
    return expr(
        f"CASE WHEN {_IS_SINGLE_MATCH} THEN {single_match_sql} WHEN {_IS_VALID_CIGAR} THEN {sum_lengths_sql} END"
    )


def is_aligned() -> Column:
    """Return whether a record is mapped and has a contig, a position and a valid reference-consuming CIGAR."""
    return expr(
        f"{flag_filter_sql(lacks=UNMAPPED)} AND contig IS NOT NULL AND pos >= 1 "
        f"AND {_IS_VALID_CIGAR} AND cigar RLIKE '[1-9][0-9]*+[MDN=X]'"
    )


def alignment_end() -> Column:
    """Return the inclusive end position of an aligned record on the reference."""
    return try_add(col("pos"), cigar_length("MDN=X") - 1)


def leading_clips() -> Column:
    """Count the soft- and hard-clipped bases at the start of an aligned record."""
    return expr(
        _sum_op_lengths_sql(r"regexp_extract(cigar, r'\A(?:[0-9]++[SH])*+', 0)", "SH")
    )


def trailing_clips() -> Column:
    """Count the soft- and hard-clipped bases at the end of an aligned record."""
    return expr(
        _sum_op_lengths_sql(r"regexp_extract(cigar, r'(?:[0-9]++[SH])*+\z', 0)", "SH")
    )


def aligned_blocks() -> Column:
    """Return the gapless alignment blocks of an aligned record.

    The result is an array of ``(block_pos, read_pos, block_length)``; both positions are 1-based.
    """
    return expr(f"""
        if({_IS_SINGLE_MATCH},
           array(struct(pos AS block_pos, 1L AS read_pos, {_SINGLE_MATCH_LENGTH} AS block_length)),
           aggregate(
               {_OPERATIONS},
               struct(pos AS on_genome, 1L AS on_read, CAST(array() AS
                   array<struct<block_pos: bigint, read_pos: bigint, block_length: bigint>>) AS blocks),
               (walk, op) -> struct(
                   try_add(walk.on_genome, if(contains('MDN=X', op.kind), op.n, 0)) AS on_genome,
                   walk.on_read + if(contains('MIS=X', op.kind), op.n, 0) AS on_read,
                   if(contains('M=X', op.kind) AND op.n > 0,
                      array_append(walk.blocks, struct(
                          walk.on_genome AS block_pos, walk.on_read AS read_pos, op.n AS block_length)),
                      walk.blocks) AS blocks),
               walk -> walk.blocks))
    """)


def extract_indels() -> Column:
    """Return the insertions and deletions of an aligned record.

    The result is an array of ``(kind, gap_length, bases_before)``; the last counts the read bases before the indel.
    """
    return expr(f"""
        aggregate(
            {_OPERATIONS},
            struct(0L AS on_read, CAST(array() AS
                array<struct<kind: string, gap_length: bigint, bases_before: bigint>>) AS gaps),
            (walk, op) -> struct(
                walk.on_read + if(contains('MIS=X', op.kind), op.n, 0) AS on_read,
                if(contains('ID', op.kind) AND op.n > 0,
                   array_append(walk.gaps, struct(op.kind AS kind, op.n AS gap_length, walk.on_read AS bases_before)),
                   walk.gaps) AS gaps),
            walk -> walk.gaps)
    """)
