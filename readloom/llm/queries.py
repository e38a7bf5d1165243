"""Queries that run each corpus operator on the tables in a data directory, reporting texts and token ids as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from readloom.llm import (
    bpe,
    language,
    packing,
    quality_rules,
    simhash,
    substrings,
    top_k,
    toxicity,
)
from readloom.llm.tables import read_table
from readloom.llm.texts import split_words
from readloom.llm.training import held_out

QUERY_STRIDE = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and the digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(spark)
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels.filter(~held_out()))
    )
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product, excluding self-matches."""
    vectors_df = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k_inner_products(
        vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0), vectors_df
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the training split; return every document's counts and filter result."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    evaluated_df = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_quality_rules(docs, labels.filter(~held_out()))
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return word counts and a digest of the remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        split_words(col("text")).alias("kept"),
        expr(
            "aggregate(spans, 0L, (words, span) -> words + span.stop - span.start) AS n_removed"
        ),
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; return the position and checksum of every piece."""
    encoded_df = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), bpe.BytePairCodec(spark)
    )
    pieces_df = packing.split_into_pieces(encoded_df)
    return packing.pack_pieces(
        pieces_df.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )
