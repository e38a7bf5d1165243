"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

Of all possible tokenizations of a pretoken, BPE produces the only one in which every adjacent pair is
compatible: encoding just their bytes returns the same two tokens (Berglund and van der Merwe 2023). The encoder
therefore does not need to replay merges. An Aho-Corasick automaton finds the longest token at each position. The
encoder accepts it if it is compatible with the previous token, otherwise tries shorter tokens, and backtracks if
none works. Dead-end positions are never revisited, so the running time is linear in the pretoken length.

Token ids are stored as ``binary``, four little-endian bytes each, which is the layout that trainers
memory-map. Encoding and decoding need no shuffle.
"""

import json
import math
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, lit, octet_length, substring

from readloom.llm.kernels import (
    to_binary_array,
    chunked_udf,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)
from readloom.llm.pieces import pretoken_offsets
from readloom.llm.texts import sanitize_text

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_NUM_BYTE_TOKENS = 256
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PRETOKEN_BYTES = 64
# Tokenizer files map these bytes to the same code point. All other bytes map to code points from 256 up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _is_compatible_pair(
    tables: SimpleNamespace, left: int, right: int, rank_limit: float = math.inf
) -> bool:
    """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

    Repeatedly undo the later merge, checking that the two tokens at the boundary would not have merged first.
    """
    while tables.merged.get((left, right), math.inf) >= rank_limit:
        if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
            return True
        if left > right:
            rank_limit, left = left, tables.halves[left][1]
        else:
            # On equal rank, the leftmost merge is applied first.
            rank_limit = right + 1
            right = tables.halves[right][0]
    return False


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _load_tokenizer_tables(path: str) -> tuple[SimpleNamespace, SimpleNamespace]:
    """Load the encoder and decoder lookup tables. The encoder indexes tokens by rank: bytes, then merges in order."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_spec(spec)
    vocab = spec["model"]["vocab"]
    non_printable = [
        byte for byte in range(_NUM_BYTE_TOKENS) if byte not in _PRINTABLE_BYTES
    ]
    byte_symbols = [
        chr(
            byte
            if byte in _PRINTABLE_BYTES
            else _NUM_BYTE_TOKENS + non_printable.index(byte)
        )
        for byte in range(_NUM_BYTE_TOKENS)
    ]
    ranks = {symbol: rank for rank, symbol in enumerate(byte_symbols)}
    # Represent token bytes as Latin-1 strings because the automaton searches text.
    token_strs = [chr(byte) for byte in range(_NUM_BYTE_TOKENS)]
    reachable = {token_str: rank for rank, token_str in enumerate(token_strs)}
    tables = SimpleNamespace(merged={}, halves=[()] * _NUM_BYTE_TOKENS)
    for rank, merge in enumerate(spec["model"]["merges"], _NUM_BYTE_TOKENS):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        if first + second in ranks or first not in ranks or second not in ranks:
            raise ValueError(
                f"each token must be made once, from earlier tokens: {first + second!r}"
            )
        left, right = pair = ranks[first], ranks[second]
        token_strs.append(token_strs[left] + token_strs[right])
        if (
            token_strs[left] in reachable
            and token_strs[right] in reachable
            and _is_compatible_pair(tables, left, right, rank)
        ):
            reachable[token_strs[rank]] = rank
        ranks[first + second] = tables.merged[pair] = rank
        tables.halves.append(pair)

    tables.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token_str, rank in reachable.items():
        tables.automaton.add_word(token_str, rank)
    tables.automaton.make_automaton()
    tables.lengths = [len(token_str) for token_str in token_strs]
    tables.shorter = [
        next(
            (
                reachable[token_str[:end]]
                for end in range(len(token_str) - 1, 0, -1)
                if token_str[:end] in reachable
            ),
            -1,
        )
        for token_str in token_strs
    ]
    tables.packed = [vocab[symbol].to_bytes(ID_BYTES, "little") for symbol in ranks]
    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    tables.added = {
        content: token_id.to_bytes(ID_BYTES, "little")
        for content, token_id in added_tokens.items()
    }

    to_latin1 = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols)}
    id_to_bytes = {token_id: content for content, token_id in added_tokens.items()}
    for symbol, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = symbol.translate(to_latin1).encode("latin-1")
    # The final entry is an empty sentinel for out-of-range ids.
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
    ]
    data = np.frombuffer(b"".join(token_bytes), np.uint8)
    offsets = lengths_to_offsets(np.array([len(entry) for entry in token_bytes]))
    return tables, SimpleNamespace(data=data, offsets=offsets)


class _PairCompatibilityCache(dict):
    """Lazily populated cache of token pair compatibility, keyed by ``left << 32 | right``."""

    def __init__(self, tables: SimpleNamespace):
        self._tables = tables

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[pair] = is_compatible = _is_compatible_pair(
            self._tables, pair >> 32, pair & 0xFFFFFFFF
        )
        return is_compatible


def _make_backtracking_encoder(tables: SimpleNamespace) -> Callable[[bytes], bytes]:
    iter_matches = tables.automaton.iter
    lengths = tables.lengths
    longest_prefix = tables.shorter
    packed_ids = tables.packed
    is_compatible = _PairCompatibilityCache(tables)

    def encode(pretoken: bytes) -> bytes:
        size = len(pretoken)
        # The longest token starting at each 1-based position, or -1 once the position is known to be a dead end.
        longest_match = [0] * (size + 2)
        for end_index, token in iter_matches(pretoken.decode("latin-1")):
            longest_match[end_index + 2 - lengths[token]] = token
        tokens, pos, token = [], 1, longest_match[1]
        while pos <= size:
            next_pos = pos + lengths[token]
            if longest_match[next_pos] >= 0 and (
                not tokens or is_compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                pos, token = next_pos, longest_match[next_pos]
                continue
            while longest_prefix[token] < 0:
                longest_match[pos] = -1
                token = tokens.pop()
                pos -= lengths[token]
            token = longest_prefix[token]
        return b"".join([packed_ids[token] for token in tokens])

    return encode


class _PretokenCache(dict):
    """Bounded cache of packed token ids, keyed by pretoken. Long pretokens are encoded but not cached."""

    def __init__(self, tables: SimpleNamespace):
        self._added = tables.added
        self._encode = _make_backtracking_encoder(tables)

    def __missing__(self, pretoken: bytes) -> bytes:
        ids = self._added.get(pretoken) or self._encode(pretoken)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES:
            self[pretoken] = ids
        return ids


class _Encoder:
    """Tokenizes chunks of texts, encoding each distinct pretoken once. Every task has its own instance."""

    def __init__(self, tables: Broadcast):
        self._tables = tables

    @cached_property
    def _ids(self) -> _PretokenCache:
        return _PretokenCache(self._tables.value)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_byte_buffer(texts)
        offsets = pretoken_offsets(
            texts, [content.decode() for content in self._tables.value.added]
        )
        pretokens = to_binary_array(data, offsets).dictionary_encode()
        distinct_pretokens = pretokens.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._ids.__getitem__, distinct_pretokens)), pa.binary()
        )
        ids, id_offsets = to_byte_buffer(encoded.take(pretokens.indices))
        return to_binary_array(ids, id_offsets[np.searchsorted(offsets, text_offsets)])


def _decode(table: SimpleNamespace, packed_ids: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(packed_ids)
    ids = np.minimum(data.view("<u4"), len(table.offsets) - 2).astype(np.intp)
    starts = table.offsets[ids]
    lengths = table.offsets[ids + 1] - starts
    texts = to_binary_array(
        table.data[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[offsets // ID_BYTES],
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    ``path`` is read on the driver and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    The broadcast size depends only on that file, not on the corpus.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tables = _load_tokenizer_tables(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._encoding, self._decoding = map(spark.sparkContext.broadcast, tables)

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids. Null or empty text produces no ids.

        Nothing is truncated, padded or appended. An added token such as ``<|endoftext|>`` gets its own id.
        """
        return chunked_udf(_Encoder(self._encoding), "binary")(sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to text. Null decodes to an empty string.

        Unknown ids and a truncated trailing id are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_table = self._decoding
        complete_ids = coalesce(
            substring(ids, 1, (token_count(ids) * ID_BYTES).cast("int")), lit(b"")
        )
        return chunked_udf(
            lambda packed_ids: _decode(broadcast_table.value, packed_ids), "string"
        )(complete_ids)


def token_count(ids: Column | str) -> Column:
    """Return the number of packed token ids."""
    return floor(octet_length(ids) / ID_BYTES)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, including duplicates and null ids. Other columns are ignored."""
    return docs.select("doc_id", codec.encode("text").alias("ids"))
