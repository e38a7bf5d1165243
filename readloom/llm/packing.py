"""Token sequence packing using the minimum bin slack heuristic (Gupta and Ho 1999; Fleszar and Hindi 2002).

Documents are split only if they exceed the context length. The packing plan is computed from a histogram of piece
lengths, which has at most one row per length regardless of corpus size: the longest remaining piece starts a
sequence, a subset sum over the remaining lengths fills it as tightly as possible, and that pattern is repeated while
enough pieces remain. Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from readloom.execution import stage
from readloom.llm.bpe import ID_BYTES, token_count
from readloom.llm.texts import let_bind
from readloom.operators.ordering import add_row_numbers

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
_SLOT_FIELDS = ("first_rank", "first_sequence", "per_sequence", "first_offset")


def split_into_pieces(
    encoded_df: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Append ``eos_id`` to each ``(doc_id, ids)`` row and split it into ``context_length`` pieces plus a remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids)``. Null or empty ids produce one piece with only the EOS token.
    Duplicate rows and rows with a null ``doc_id`` are split like any other, and other columns are ignored.
    """
    ids_with_eos = concat(
        coalesce("ids", lit(b"")), lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    docs_df = encoded_df.select("doc_id", ids_with_eos.alias("ids")).withColumn(
        "doc_tokens", token_count("ids")
    )
    piece_bytes = context_length * ID_BYTES

    def split_ids(ids: Column) -> Column:
        starts = sequence(lit(1), octet_length(ids), lit(piece_bytes))
        return transform(starts, lambda start: substring(ids, start, piece_bytes))

    return docs_df.select(
        "doc_id",
        "doc_tokens",
        posexplode(let_bind(col("ids"), split_ids)).alias("piece", "ids"),
    ).select(
        "doc_id",
        (col("piece").cast("long") * context_length).alias("start"),
        token_count("ids").alias("length"),
        "doc_tokens",
        "ids",
    )


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths that best fills ``capacity``, using each at most ``counts[length]`` times.

    Reachable sums are tracked in a bitset, where bit ``s`` is set if the sum ``s`` is reachable. Long pieces are
    tried first and short ones are used only as needed, so that they remain available to fill later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        history.append((length, reachable))
        remaining = min(counts[length], capacity // length)
        multiplier = 1
        while remaining:
            multiplier = min(multiplier, remaining)
            reachable |= (reachable << multiplier * length) & capacity_mask
            remaining = remaining - multiplier
            multiplier = 2 * multiplier
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            total -= length
            selected[length] += 1
    return selected


def plan_packing_patterns(
    histogram: Mapping[int, int], context_length: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that cover the histogram, where a pattern is one sequence's piece lengths.

    Each pattern more than halves the count of some length and leaves fewer such pieces than fit in one sequence,
    so there are only a few patterns per length regardless of how large the counts are.
    """
    remaining = Counter(dict(sorted(histogram.items())))
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, context_length - longest) + Counter(
            [longest]
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _build_slot_table(histogram: Mapping[int, int], context_length: int) -> pa.Table:
    """Build a lookup table from each piece length to the pattern slots that its pieces fill, in rank order."""
    slots = {length: [] for length in histogram}
    assigned_counts = Counter()
    next_sequence_id = 0
    for pattern, repeats in plan_packing_patterns(histogram, context_length):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots[length].append(
                (assigned_counts[length] + 1, next_sequence_id, count, offset)
            )
            assigned_counts[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
    slots_type = pa.list_(pa.struct([(name, pa.int64()) for name in _SLOT_FIELDS]))
    return pa.table(
        {
            "length": pa.array(slots, pa.int64()),
            "slots": pa.array(slots.values(), slots_type),
        }
    )


def pack_pieces(
    pieces_df: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    order_by: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both contiguous from 0, based on its ``length``.

    All other columns are preserved; existing ``sequence_id`` or ``offset`` columns are replaced. Pieces of equal
    length are sorted by ``order_by``, so the result does not depend on partitioning, and duplicate rows each get
    their own slot. Raises ``ValueError`` if a length is null or outside ``1 .. context_length``. Empty input
    produces empty output.
    """
    nested_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    staged_df = stage(nested_df.withColumn("piece_no", monotonically_increasing_id()))
    sort_keys = {
        f"key_{index}": col("piece")[name] for index, name in enumerate(order_by)
    }
    # Rank a narrow projection so that the token ids are shuffled only once.
    narrow_df = staged_df.withColumns(
        {"length": col("piece.length").cast("long"), **sort_keys}
    ).drop("piece")
    length_counts_df = narrow_df.groupBy(
        when(col("length").between(1, context_length), col("length"))
    ).count()
    histogram = dict(map(tuple, length_counts_df.collect()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {context_length}"
        )

    slots_df = broadcast(
        pieces_df.sparkSession.createDataFrame(
            _build_slot_table(histogram, context_length)
        )
    )
    ranked_df = add_row_numbers(narrow_df, ["length"], list(sort_keys)).join(
        slots_df, "length"
    )
    slotted_df = ranked_df.withColumn(
        "slot", expr("element_at(filter(slots, slot -> slot.first_rank <= row_no), -1)")
    )
    assignments_df = slotted_df.selectExpr(
        "piece_no",
        "slot.first_sequence + (row_no - slot.first_rank) div slot.per_sequence AS sequence_id",
        "slot.first_offset + (row_no - slot.first_rank) % slot.per_sequence * length AS offset",
    )
    return staged_df.join(assignments_df, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, context_length: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``offsets`` holds the start of each piece, for building attention masks. ``ids`` is padded to ``context_length``
    with ``pad_id``, unless ``n_tokens`` is a power of two, which already batches efficiently.
    """
    grouped_df = packed_df.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
    )
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    padded_bytes_expr = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {context_length}) * {ID_BYTES})"
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.offset AS offsets",
        f"rpad(aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)), {padded_bytes_expr}, X'{pad_hex}') AS ids",
    )
