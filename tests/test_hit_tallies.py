"""Tests for placement confidence computed from per-shard hit counts, using synthetic sequences."""

import random

import pytest
from readloom.operators.reads import deduplicate_read_sequences
from tests.odd_site import bases
from tests.test_seeding import build_search_inputs
from tests.traffic import measure_shuffle_bytes


def join_with_spacers(units: list[str]) -> str:
    return "".join(unit + bases(f"spacer{n}", 60 + n) for n, unit in enumerate(units))


def test_read_deduplication_shuffles_under_three_bits_per_base(spark):
    expected = [
        ("run", str(n // 2), 1 + n % 2, bases(f"read{n}", 150)) for n in range(10_000)
    ]
    expected += [
        (None, None, 1, "ACGT"),
        ("run", "empty", 1, ""),
        ("run", "stray", 2, "AZ"),
    ]
    duplicates = [
        *expected[:5] * 2_000,
        ("run", "0", 1, "t" * 150),
        (None, None, 1, "c"),
        ("run", "stray", 2, "AÉ"),
    ]
    rows = [(*read, "I" * len(read[3])) for read in [*duplicates, *expected]] + [
        ("run", "0", 2, None, None)
    ]
    reads_df = spark.createDataFrame(
        rows, "run_id string, read_name string, mate int, seq string, qual string"
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: deduplicate_read_sequences(reads_df).collect()
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)
    assert 0 < 8 * shuffle_bytes < 3 * 150 * len(expected)
