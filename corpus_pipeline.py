"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns of any name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from readloom.execution import ensure_min_partitions, stage_and_clean_shuffle
from readloom.llm import bpe, language, packing, secret_scan, simhash, substrings
from readloom.llm.training import held_out


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently identified as a corpus language.

    A null ``lang`` or ``doc_id`` only excludes a row from model training. Duplicate rows get the same prediction.
    """
    return language.filter_identified_languages(
        ensure_min_partitions(docs),
        language.fit_language_model(docs.filter(~held_out())),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(ensure_min_partitions(docs))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur under a lower id, and drop rows left empty as a result."""
    return substrings.drop_repeated_passages(ensure_min_partitions(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and other random tokens with a placeholder. No rows are dropped."""
    return secret_scan.redact_secrets(ensure_min_partitions(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece's ``ids`` and position in a sequence. Null text is treated as empty.

    ``readloom.llm.packing.assemble_sequences`` concatenates the pieces into padded rows.
    """
    pieces = packing.split_into_pieces(
        bpe.encode_documents(ensure_min_partitions(docs), bpe.BytePairCodec(spark))
    )
    return packing.pack_pieces(pieces).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to a folder's ``documents``, writing each result as Parquet to ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_shuffle(stage_fn(spark, docs, sf_dir))
    return docs
