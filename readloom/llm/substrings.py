"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing (Kuruppu et al. 2010).

A *window* is ``min_words`` consecutive words. Its *anchor* (minimizer) is the minimum hash of its word n-grams, so
equal windows have equal anchors. Each document is split into *blocks*, overlapping spans whose windows share an
anchor, and the blocks are indexed by anchor. Any reference block that contains one of a block's windows therefore has
the same anchor, and each block is greedily factorized against all such blocks from earlier documents.

Three cases are resolved without shuffling text:

- a block whose anchor occurs in no other document, which is true of most of a corpus, has no factors;
- a block with the same anchor and 64-bit digest as an earlier block is one factor, so duplicates are pruned early;
- blocks of a skewed anchor, too large for one task, are split into single windows, to which the second case applies.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, inline, when

from readloom.execution import get_shuffle_partitions, stage, stage_and_clean_shuffle
from readloom.llm.kernels import (
    to_binary_array,
    chunked_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    repeat_range_ids,
    concat_ranges,
    to_byte_buffer,
    make_span_hasher,
)
from readloom.llm.texts import (
    ROW_KEY,
    doc_id_from_row_key,
    with_row_key,
    prevent_inlining,
    sanitize_text,
    replace_doc_text,
)
from readloom.operators.skew import salted_join

MIN_WORDS = 50
MAX_DICTIONARY_WORDS = 100_000
_ANCHOR_WORDS = 10
_FACTOR_BATCH_SIZE = 10_000
_BLOCKS_SCHEMA = "array<struct<anchor: long, digest: long, start: long, length: long>>"
_FACTOR_COLUMNS = [*ROW_KEY, "start", "length", "source_id", "source_start"]
_IS_SHARED = "min(doc_order) < max(doc_order) AS shared"


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the word bytes in concatenated texts, and the start and stop offset of each word."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        is_word_byte,
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_blocks(min_words: int, anchor_words: int, texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    is_word_byte, starts, stops = _find_word_boundaries(data, offsets)
    words = to_binary_array(
        data[is_word_byte], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    ngram_starts = np.arange(len(hashes) - anchor_words + 1)
    min_hashes = _sliding_minimum(
        make_span_hasher(hashes)(ngram_starts, ngram_starts + anchor_words),
        min_words - anchor_words + 1,
    )

    doc_offsets = np.searchsorted(starts, offsets)
    window_counts = np.maximum(np.diff(doc_offsets) - min_words + 1, 0)
    window_starts = concat_ranges(doc_offsets[:-1], window_counts)
    row_ids = repeat_range_ids(window_counts)
    anchors = min_hashes[window_starts].view(np.int64)
    # If the anchor spans the whole window, each window is a separate block, even when adjacent windows are equal.
    continues_block = (
        (np.diff(row_ids, prepend=-1) == 0)
        & (np.diff(anchors, prepend=0) == 0)
        & (anchor_words < min_words)
    )
    first_windows = np.flatnonzero(~continues_block)
    block_starts = window_starts[first_windows]
    row_ids = row_ids[first_windows]
    lengths = np.diff(first_windows, append=len(window_starts)) + min_words - 1
    hash_slices = map(
        hashes.__getitem__,
        map(slice, block_starts.tolist(), (block_starts + lengths).tolist()),
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, hash_slices), np.uint64).view(
        np.int64
    )
    blocks = pa.StructArray.from_arrays(
        [anchors[first_windows], digests, block_starts - doc_offsets[row_ids], lengths],
        ["anchor", "digest", "start", "length"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(len(texts) + 1)).astype(np.int32), blocks
    )


def _explode_blocks(text: Column, min_words: int, anchor_words: int) -> Column:
    return inline(
        chunked_udf(
            partial(_split_into_blocks, min_words, anchor_words), _BLOCKS_SCHEMA
        )(text)
    )


def _with_first_occurrence(blocks_df: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``source_start`` to each staged block, locating the first block with the same words."""
    first_occurrence = expr(
        "min(struct(doc_order AS source_id, start AS source_start)) AS first"
    )
    sources_df = (
        blocks_df.groupBy("anchor", "digest")
        .agg(first_occurrence)
        .select("anchor", "digest", "first.*")
    )
    return salted_join(blocks_df, sources_df, ["anchor", "digest"]).drop("digest")


def _extract_block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per requested block of each text, with the block's words joined by single spaces."""
    for batch in batches:
        for offset in range(0, len(batch), 256):
            chunk = batch.slice(offset, 256)
            blocks, counts = (
                chunk["blocks"].flatten(),
                chunk["blocks"].value_lengths().to_numpy(),
            )
            spans = zip(
                blocks.field("start").to_pylist(), blocks.field("length").to_pylist()
            )
            block_texts = []
            for text, count in zip(chunk["text"], counts):
                words = text.as_py().split()
                block_texts += [
                    b" ".join(words[start : start + length])
                    for start, length in islice(spans, count)
                ]
            keys = chunk.select(ROW_KEY).take(repeat_range_ids(counts))
            columns = [
                *keys.columns,
                *blocks.flatten(),
                pa.array(block_texts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*ROW_KEY, *(field.name for field in blocks.type), "words"]
            )


class _Block:
    """A block's words and its sliding windows, indexed by starting word position."""

    def __init__(self, key: tuple[int, int], start: int, text: bytes, min_words: int):
        self.key = key
        self.start = start
        self.words = text.split(b" ")
        offsets = list(accumulate([len(word) + 1 for word in self.words], initial=0))
        self.windows = [
            text[begin : end - 1] for begin, end in zip(offsets, offsets[min_words:])
        ]


def _factorize_block(
    block: _Block, dictionary: dict[bytes, tuple[_Block, int]], min_words: int
) -> Iterator[tuple]:
    """Factorize a block greedily: look up a window in the dictionary and extend the match as far as possible."""
    pos = 0
    while pos < len(block.windows):
        if block.windows[pos] not in dictionary:
            pos += 1
            continue
        (source, source_pos), length = dictionary[block.windows[pos]], min_words
        for word, source_word in zip(
            block.words[pos + length :], source.words[source_pos + length :]
        ):
            if word != source_word:
                break
            length += 1
        yield *block.key, block.start + pos, length, source.key[
            0
        ], source.start + source_pos
        # Resume at the first window that crosses the end of this factor, since it may match another source.
        pos += length - min_words + 1


def _factorize_anchor_group(rows: Iterable[tuple], min_words: int) -> Iterator[tuple]:
    """Factorize an anchor's blocks in document order, adding each document's windows to the dictionary afterwards."""
    dictionary = {}
    for _, doc_rows in groupby(rows, itemgetter(1)):
        blocks = [
            _Block((doc_order, text_hash), start, words, min_words)
            for _, doc_order, text_hash, start, words in doc_rows
        ]
        for block in blocks if dictionary else ():
            yield from _factorize_block(block, dictionary, min_words)
        for block in blocks:
            for pos, window in enumerate(block.windows):
                dictionary.setdefault(window, (block, pos))


def _factorize_sorted_batches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    factors = (
        factor
        for _, group in groupby(rows, itemgetter(0))
        for factor in _factorize_anchor_group(group, min_words)
    )
    for factor_batch in batched(factors, _FACTOR_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*factor_batch)],
            _FACTOR_COLUMNS,
        )


def _find_shared_blocks(texts: DataFrame, min_words: int) -> DataFrame:
    """Stage and return the blocks whose anchor occurs in more than one document id."""
    index_df = stage(
        texts.select(
            *ROW_KEY,
            _explode_blocks(
                col("text"), min_words, min(_ANCHOR_WORDS, (min_words + 1) // 2)
            ),
        )
    )
    shared_anchors_df = (
        index_df.groupBy("anchor")
        .agg(expr(_IS_SHARED))
        .filter("shared")
        .select("anchor")
    )
    return stage_and_clean_shuffle(salted_join(index_df, shared_anchors_df, ["anchor"]))


def _load_colliding_blocks(
    originals_df: DataFrame, texts: DataFrame, dictionary_words: int
) -> DataFrame:
    """Stage the blocks that share an anchor with a different block, adding ``words`` and the ``crowded`` skew flag."""
    anchor_stats_df = originals_df.groupBy("anchor").agg(
        expr(_IS_SHARED), (F.sum("length") > dictionary_words).alias("crowded")
    )
    colliding_df = salted_join(
        originals_df, anchor_stats_df.filter("shared").drop("shared"), ["anchor"]
    )
    doc_blocks_df = colliding_df.groupBy(*ROW_KEY).agg(
        expr("collect_set(struct(anchor, start, length, crowded)) AS blocks")
    )
    schema = "doc_order long, text_hash long, anchor long, start long, length long, crowded boolean, words binary"
    return stage_and_clean_shuffle(
        texts.join(doc_blocks_df, ROW_KEY).mapInArrow(_extract_block_words, schema)
    )


def _factorize_blocks(blocks_df: DataFrame, min_words: int) -> DataFrame:
    sort_cols = ["anchor", *ROW_KEY, "start"]
    partitioned_df = blocks_df.select(*sort_cols, "words").repartition(
        get_shuffle_partitions(blocks_df), "anchor"
    )
    schema = ", ".join(f"{name} long" for name in _FACTOR_COLUMNS)
    return partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        partial(_factorize_sorted_batches, min_words), schema
    )


def _explode_windows(blocks_df: DataFrame, min_words: int) -> DataFrame:
    windows_df = blocks_df.select(
        *ROW_KEY,
        col("start").alias("shift"),
        _explode_blocks(col("words"), min_words, min_words),
    )
    return stage(windows_df.withColumn("start", expr("start + shift")).drop("shift"))


def _find_factors_by_row_key(
    keyed_df: DataFrame, min_words: int, dictionary_words: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = keyed_df.select(
        *ROW_KEY, sanitize_text("doc.text").cast("binary").alias("text")
    )
    blocks_df = stage_and_clean_shuffle(
        _with_first_occurrence(_find_shared_blocks(texts, min_words))
    )
    colliding_df = _load_colliding_blocks(
        blocks_df.filter("source_id = doc_order"), texts, dictionary_words
    )
    windows_df = _with_first_occurrence(
        _explode_windows(colliding_df.filter("crowded"), min_words)
    )
    duplicates_df = (
        blocks_df.unionByName(windows_df)
        .filter("source_id < doc_order")
        .select(*_FACTOR_COLUMNS)
    )
    return duplicates_df.union(
        _factorize_blocks(colliding_df.filter("NOT crowded"), min_words)
    )


def find_duplicate_factors(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    dictionary_words: int = MAX_DICTIONARY_WORDS,
) -> DataFrame:
    """Return ``(doc_id, start, length, source_id, source_start)`` for word spans also found in an earlier document.

    Positions are 0-based word offsets. Factors have at least ``min_words`` words and may overlap; together they
    cover exactly the words that :func:`remove_repeated_passages` removes. Duplicate rows yield their factors once.
    ``dictionary_words`` limits the reference words a task holds at a time and does not affect which words are covered.
    """
    factors_df = _find_factors_by_row_key(
        with_row_key(docs), min_words, dictionary_words
    ).distinct()
    return factors_df.select(
        doc_id_from_row_key().alias("doc_id"), *_FACTOR_COLUMNS[len(ROW_KEY) :]
    )


def _remove_spans(text: bytes, starts: list[int], lengths: list[int]) -> dict:
    _, word_starts, word_stops = _find_word_boundaries(
        np.frombuffer(text, np.uint8), np.array([0])
    )
    spans = []
    for start, length in sorted(zip(starts, lengths)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], start + length))
        else:
            spans.append((start, start + length))
    fragments, pos = [], 0
    for start, stop in spans:
        if stop < len(word_starts):
            fragments.append(text[pos : word_starts[start]])
            pos = word_starts[stop]
        else:
            fragments.append(text[pos : word_stops[start - 1]] if start else b"")
            pos = len(text)
    return {"text": b"".join([*fragments, text[pos:]]).decode(), "spans": spans}


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    span_type = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    result_type = pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])
    for columns in batches:
        for chunk_slice in iter_chunk_slices(columns[0]):
            rows = zip(*(column[chunk_slice].to_pylist() for column in columns))
            yield pa.array(
                [_remove_spans(*row) if row[1] else None for row in rows], result_type
            )


def _deduplicate_passages(
    docs: DataFrame, min_words: int, dictionary_words: int
) -> DataFrame:
    """Return ``(doc, cut)``, where ``cut`` holds the new text and removed spans, or is null for unchanged rows."""
    keyed_df = with_row_key(docs)
    factors_df = _find_factors_by_row_key(keyed_df, min_words, dictionary_words)
    doc_factors_df = stage_and_clean_shuffle(
        factors_df.groupBy(*ROW_KEY).agg(
            expr("collect_set(struct(start, length)) AS factors")
        )
    )
    # Avoid sending texts without factors to the Python UDF.
    affected_text = sanitize_text(
        when(col("factors").isNotNull(), col("doc.text"))
    ).cast("binary")
    remove_spans_udf = arrow_udf(
        _remove_spans_in_batches,
        "text string, spans array<struct<start: long, stop: long>>",
    )
    joined_df = keyed_df.join(doc_factors_df, ROW_KEY, "left")
    return joined_df.select(
        "doc",
        prevent_inlining(
            remove_spans_udf(affected_text, "factors.start", "factors.length")
        ).alias("cut"),
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    dictionary_words: int = MAX_DICTIONARY_WORDS,
) -> DataFrame:
    """Return ``(doc_id, text, spans)`` per row, removing every window that also occurs under a smaller ``doc_id``.

    ``spans`` are the removed word ranges, 0-based with exclusive ``stop``. Windows are matched against the original
    input, and words must match exactly. Whitespace in the remaining text is preserved. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other, and null ids sort last. Other columns are
    ignored; empty input gives empty output.
    """
    return _deduplicate_passages(
        docs.select("doc_id", "text"), min_words, dictionary_words
    ).select(
        "doc.doc_id",
        coalesce("cut.text", sanitize_text("doc.text")).alias("text"),
        coalesce("cut.spans", array()).alias("spans"),
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Apply :func:`remove_repeated_passages`, preserving all columns regardless of name and updating ``n_chars``.

    Rows with every word removed are dropped. Rows with none removed, including null or empty texts, are unchanged.
    """
    deduplicated_df = _deduplicate_passages(docs, min_words, MAX_DICTIONARY_WORDS)
    return replace_doc_text(
        deduplicated_df.filter("cut.text IS DISTINCT FROM ''"), col("cut.text")
    )
