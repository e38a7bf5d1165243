"""Test minimum bin slack packing against exhaustive search, and packed sequences against the input tokens."""

import math
import random
import struct
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readloom.llm.bpe import encode_documents
from readloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    split_into_pieces,
    pack_pieces,
    plan_packing_patterns,
)
from tests.llm.corpus import (
    edge_case_rows,
    row_multiset,
    create_corpus_df,
    generate_text,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_exhaustive_search(counts, capacity):
    sums = {
        math.sumprod(counts, multiplicities)
        for multiplicities in product(*(range(count + 1) for count in counts.values()))
    }
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_plan_has_no_slack_where_first_fit_needs_a_third_bin():
    assert list(plan_packing_patterns({3: 2, 2: 4}, 7)) == [(Counter({3: 1, 2: 2}), 2)]


def test_plan_for_billions_of_pieces_has_few_patterns_and_little_padding():
    rng = random.Random(0)
    histogram = {
        length: int(rng.uniform(1, 2) * 10**8 * math.exp(-length / 700))
        for length in range(1, 2049)
    }
    patterns = list(plan_packing_patterns(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 2048
    assert 2048 * sum(repeats for _, repeats in patterns) < 1.001 * math.sumprod(
        histogram, histogram.values()
    )


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, codec, library_tokenizer, uncoalesced
):
    rows = edge_case_rows() + [(n, generate_text(n, n % 90)) for n in range(300)]
    context_length = 128
    expected = []
    for doc_id, text in rows:
        ids = [*library_tokenizer.encode(text or "").ids, 1]
        for start in range(0, len(ids), context_length):
            piece_ids = ids[start : start + context_length]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_ids),
                    len(ids),
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids),
                )
            )
    packed_df = pack_pieces(
        split_into_pieces(
            encode_documents(create_corpus_df(spark, rows), codec), context_length
        ),
        context_length,
    )
    pieces = packed_df.orderBy("offset").collect()
    pieces_by_sequence = defaultdict(list)
    assert row_multiset(piece[:5] for piece in pieces) == row_multiset(expected)

    for piece in pieces:
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = assemble_sequences(packed_df, context_length, pad_id=7).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(pieces_by_sequence))
    )
    assert (
        len(sequences) <= 1.002 * sum(piece.length for piece in pieces) / context_length
    )
    for sequence_id, n_tokens, offsets, ids in sequences:
        sequence_pieces = pieces_by_sequence[sequence_id]
        assert [*offsets, n_tokens] == list(
            accumulate((piece.length for piece in sequence_pieces), initial=0)
        )
        padding = 0 if n_tokens.bit_count() == 1 else context_length - n_tokens
        assert (
            padding >= 0
            and ids
            == b"".join(piece.ids for piece in sequence_pieces)
            + struct.pack("<I", 7) * padding
        )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, uncoalesced
):
    pieces_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "if(id % 3 = 0, 5, id % 16 + 1) AS length",
        "'old' AS offset",
        "id AS piece_no",
    )
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(num_partitions), 16)
        for num_partitions in (1, 5)
    )
    assert first_df.columns == [
        "doc_id",
        "start",
        "length",
        "piece_no",
        "sequence_id",
        "offset",
    ]
    assert (
        row_multiset(first_df) == row_multiset(second_df)
        and first_df.filter("piece_no != doc_id").isEmpty()
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 16"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, start long, length long"
            ),
            16,
        )


def test_empty_input(spark, codec):
    assert (
        assemble_sequences(
            pack_pieces(
                split_into_pieces(encode_documents(create_corpus_df(spark, []), codec))
            )
        ).collect()
        == []
    )
