"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import json
import random
import struct
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from readloom.llm import bpe
from tests.llm.corpus import edge_case_rows, row_multiset, create_corpus_df

TEXT_FRAGMENTS = [
    *"' stdm!1é\n\t \x1c",
    "re",
    "ll",
    "ve",
    "  ",
    "'S",
    "<|endoftext|>",
    "<|",
    "the",
    "aaa",
    "…",
    "²",
]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def local_encoder(path: str):
    encoder = bpe._Encoder(SimpleNamespace(value=bpe._load_tokenizer_tables(path)[0]))
    return lambda texts: encoder(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    return local_encoder(tokenizer_path)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_library_on_arbitrary_text(encode, library_tokenizer, texts):
    assert encode(texts) == [
        packed(library_tokenizer.encode(text).ids) for text in texts
    ]


def test_encode_matches_library_across_unicode_ranges(encode, library_tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x33000, 11),
        0x10FFFF,
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert encode([text]) == [packed(library_tokenizer.encode(text).ids)]


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "=-", "0123456789", " "])
def test_encode_matches_library_on_very_long_pretoken(
    encode, library_tokenizer, letters
):
    text = "".join(random.Random(0).choices(letters, k=60_001))
    assert encode([text]) == [packed(library_tokenizer.encode(text).ids)]


def test_encode_never_emits_tokens_unreachable_by_merges(tokenizer_path, tmp_path):
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["c", "c"],
        ["abc", "c"],
        ["cc", "c"],
        ["ab", "ccc"],
    ]
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1] + [
        "".join(merge) for merge in merges
    ]
    spec["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(reversed(tokens))},
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    texts = ["".join(random.Random(n).choices("abc", k=n % 14)) for n in range(500)]
    tokenizer = Tokenizer.from_file(str(path))
    assert local_encoder(str(path))(texts) == [
        packed(tokenizer.encode(text).ids) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(
            spark, str(Path(tokenizer_path).with_name("word_bpe_49k.json"))
        )


def test_edge_case_rows_round_trip(spark, codec, library_tokenizer):
    encoded_df = bpe.encode_documents(create_corpus_df(spark, edge_case_rows()), codec)
    actual_df = encoded_df.select("doc_id", "ids", codec.decode(col("ids")))
    texts = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert row_multiset(actual_df) == row_multiset(
        (doc_id, packed(library_tokenizer.encode(text).ids), text)
        for doc_id, text in texts
    )


def test_decode_matches_library_on_arbitrary_ids(spark, codec, library_tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 50_257, 2**32 - 1, 1_000], k=n % 9)
        for n in range(300)
    ]
    rows = [
        (packed(ids), library_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    rows += [(None, ""), (packed([64]) + b"\1\2", "a")]
    decoded_df = spark.createDataFrame(rows, "ids binary, text string").select(
        "text", codec.decode(col("ids"))
    )
    assert all(expected == actual for expected, actual in decoded_df.collect())


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, codec, library_tokenizer
):
    (ids,) = spark.range(1).select(codec.encode(lit(b"a\xffb").cast("string"))).first()
    assert ids == packed(library_tokenizer.encode("a�b").ids)


def test_empty_input(spark, codec):
    assert bpe.encode_documents(create_corpus_df(spark, []), codec).collect() == []
