"""Test the corpus queries on the sample tables against SQL, Python references or held-out labels."""

import hashlib
import re
import struct
import zlib

import duckdb
import pytest

from readloom.llm import queries, sql
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import row_multiset, create_corpus_df
from tests.llm.test_quality_rules import BASE_STAT_COLUMNS, compute_base_statistics
from tests.llm.test_simhash import brute_force_groups, reference_simhash


def column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_table_rows(data_dir, table)}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_site):
    return column_by_doc_id(sample_site, "documents", "text")


@pytest.fixture(scope="module")
def packed_ids(texts, library_tokenizer):
    encoded = zip(texts, library_tokenizer.encode_batch(list(texts.values())))
    return {
        doc_id: struct.pack(f"<{len(tokens)}I", *tokens.ids)
        for doc_id, tokens in encoded
    }


@pytest.mark.parametrize("name", ["nearest_embeddings", "repeated_passages"])
def test_query_matches_reference_sql(spark, sample_site, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_site}/{table}.parquet").create_view(table)
        expected = (
            connection.sql(getattr(sql, name.upper())).to_arrow_table().to_pylist()
        )
    assert_same_rows(collect_rows(getattr(queries, name)(spark, sample_site)), expected)


def test_bpe_round_trip_digests_match_reference(spark, sample_site, texts, packed_ids):
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(texts[doc_id].encode()))
        for doc_id, ids in packed_ids.items()
    ]
    assert row_multiset(queries.bpe_round_trip(spark, sample_site)) == row_multiset(
        expected
    )


def test_packed_pieces_have_correct_checksums_and_little_padding(
    spark, sample_site, packed_ids
):
    pieces = queries.packed_pieces(spark, sample_site).collect()
    for piece in pieces:
        ids = packed_ids[piece.doc_id] + struct.pack("<I", 1)
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start :][: 4 * piece.length])
    total_tokens = sum(len(ids) // 4 + 1 for ids in packed_ids.values())
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.995 * 2048 * len({p.sequence_id for p in pieces})
    )


def test_near_duplicate_fingerprints_and_groups_match_brute_force(
    spark, sample_site, texts
):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = []
    for group in brute_force_groups(set(fingerprints.values()), 4):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", min(doc_ids))
            for doc_id in doc_ids
        ]
    assert row_multiset(queries.near_duplicates(spark, sample_site)) == row_multiset(
        expected
    )


def test_held_out_language_accuracy(spark, sample_site):
    labels = column_by_doc_id(sample_site, "documents", "lang")
    predictions = queries.document_languages(spark, sample_site).collect()
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        (doc_id, is_held_out(doc_id)) for doc_id in labels
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_toxicity_recall_and_false_positive_rate(spark, large_site):
    labels = column_by_doc_id(large_site, "labels", "toxic")
    predictions = (
        queries.toxicity_scores(spark, large_site).filter("held_out").collect()
    )
    confusion_matrix = row_multiset(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )


def test_quality_statistics_and_held_out_accuracy(spark, sample_site, texts):
    labels = column_by_doc_id(sample_site, "labels", "quality")
    actual = queries.quality_verdicts(spark, sample_site).collect()
    expected = [
        (doc_id, *compute_base_statistics(text)) for doc_id, text in texts.items()
    ]
    assert row_multiset(
        [row[name] for name in ("doc_id", *BASE_STAT_COLUMNS)] for row in actual
    ) == row_multiset(expected)
    eval_rows = [
        row
        for row in actual
        if row.doc_id in labels and is_held_out(row.doc_id) and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
    assert not all(row.kept for row in eval_rows)
