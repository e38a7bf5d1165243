"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and each is split into ``d // 2 + 1`` segments, at least one segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard, and
fingerprints that share a signature are verified as candidate pairs. There are no false negatives.

Only distinct fingerprints are indexed, so exact duplicates add no cost. Skewed signatures are split into tiles of
bounded size, and each task emits a spanning forest of the edges it finds rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, struct

from readloom.execution import broadcast_staged_if_small, get_shuffle_partitions, stage
from readloom.llm.kernels import chunked_udf
from readloom.llm.texts import ROW_KEY, with_row_key, sanitize_text
from readloom.operators.components import connected_components, label_components
from readloom.operators.skew import salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PART_SIZE = 1024
_FINGERPRINT_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1
_VERIFY_BATCH_ROWS = 250_000


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint: the bits set in more than half of its word shingles' XXH64 hashes.

    Only A to Z are lowercased, and every occurrence of a shingle is counted. A text shorter than ``shingle_words``
    forms a single shingle. Null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return chunked_udf(kernel, "long")(sanitize_text(text).cast("binary"))


def _explode_segments(max_distance: int) -> Column:
    """Generate one row per segment with its lowest bit, highest bit and bitmask."""
    num_segments = max_distance // 2 + 1
    segment_exprs = [
        f"({low}, {stop - 1}, shiftleft(shiftrightunsigned(-1L, {_FINGERPRINT_BITS - stop + low}), {low}))"
        for low, stop in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    return expr(f"inline(array({', '.join(segment_exprs)})) AS (low, high, mask)")


def _generate_signatures(segments_df: DataFrame, *kept: str) -> DataFrame:
    variants_df = segments_df.selectExpr(
        *kept, "value", "explode(sequence(low, high)) AS wildcard"
    )
    return variants_df.selectExpr(
        *kept, "xxhash64(wildcard, value & ~shiftleft(1L, wildcard)) AS signature"
    )


def _build_tiled_index(
    fingerprints_df: DataFrame, max_distance: int, part_size: int
) -> DataFrame:
    """Return ``(tile, fingerprint)`` rows such that any two fingerprints with a common signature share a tile."""
    segments_df = fingerprints_df.select("fingerprint", _explode_segments(max_distance))
    segments_df = segments_df.withColumn("value", expr("fingerprint & mask"))
    # Each signature covers two segment values, so counting values detects skewed signatures at a fraction of the cost.
    frequent_df = (
        segments_df.groupBy("low", "high", "value")
        .count()
        .filter(2 * col("count") > part_size)
    )
    num_parts = ceil(F.sum("count") / part_size).alias("parts")
    skewed_df = broadcast_staged_if_small(
        stage(
            _generate_signatures(frequent_df, "count")
            .groupBy("signature")
            .agg(num_parts)
        )
    )
    signatures_df = (
        _generate_signatures(segments_df, "fingerprint")
        .join(skewed_df, "signature", "left")
        .fillna({"parts": 1})
    )
    part_pairs_df = signatures_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0L, parts - 1)) AS other",
    )
    return part_pairs_df.filter("own != other OR parts = 1").selectExpr(
        "xxhash64(signature, least(own, other), greatest(own, other)) AS tile",
        "fingerprint",
    )


def _spanning_forest(edges: list[np.ndarray]) -> np.ndarray:
    nodes, node_indices = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    forest = np.stack(
        (nodes, nodes[label_components(node_indices.reshape(2, -1), len(nodes))])
    )
    return forest[:, forest[0] != forest[1]]


def _find_close_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield pairs with equal keys within Hamming distance ``max_distance``, using a sort-merge self-join by lag."""
    order = np.argsort(keys)
    keys, fingerprints, indices, lag = (
        keys[order],
        fingerprints[order],
        np.arange(len(keys)),
        0,
    )
    while len(indices):
        lag += 1
        indices = indices[: np.searchsorted(indices, len(keys) - lag)]
        indices = indices[keys[indices] == keys[indices + lag]]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + lag])
            <= max_distance
        ]
        yield np.stack((fingerprints[matches], fingerprints[matches + lag]))


def _verify_candidates(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate edges within complete tiles.

    Matching fingerprints must also agree on one of ``max_distance + 1`` interleaved bitmasks. Joining on each mask
    in turn prunes nearly all pairs that share a signature by chance.
    """
    tiles = tiles.view(np.uint64)
    fingerprints = fingerprints.view(np.uint64)
    edges = [np.empty((2, 0), np.uint64)]
    num_buffered = 0
    for offset in range(max_distance + 1):
        mask = np.uint64(
            sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, max_distance + 1))
        )
        for pairs in _find_close_pairs(
            tiles ^ (fingerprints & mask), fingerprints, max_distance
        ):
            edges.append(pairs)
            if (num_buffered := num_buffered + pairs.shape[1]) > _VERIFY_BATCH_ROWS:
                edges, num_buffered = [_spanning_forest(edges)], 0
    return pa.record_batch(
        dict(zip("ab", np.ascontiguousarray(_spanning_forest(edges)).view(np.int64)))
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(
            np.stack((batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()))
        )
        if sum(rows.shape[1] for rows in buffer) > _VERIFY_BATCH_ROWS:
            rows = np.hstack(buffer)
            last_tile_start = np.searchsorted(rows[0], rows[0, -1])
            yield _verify_candidates(*rows[:, :last_tile_start], max_distance)
            buffer = [rows[:, last_tile_start:]]
    yield _verify_candidates(*np.hstack(buffer), max_distance)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, component)`` for each fingerprint with a near match in a staged table of distinct ones.

    A tile holds at most about twice ``part_size`` fingerprints; ``part_size`` does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    index_df = _build_tiled_index(fingerprints_df, max_distance, part_size)
    sorted_df = index_df.repartition(
        get_shuffle_partitions(index_df), "tile"
    ).sortWithinPartitions("tile")
    edges_df = sorted_df.mapInArrow(
        partial(_link_tiles, max_distance), "a long, b long"
    )
    return connected_components(edges_df.distinct()).toDF("fingerprint", "component")


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each distinct fingerprint's component, and each component's first row."""
    fingerprint_col = fingerprint("doc.text", shingle_words).alias("fingerprint")
    fingerprints_df = stage(
        with_row_key(docs).select(
            *ROW_KEY, col("doc.doc_id").cast("long").alias("doc_id"), fingerprint_col
        )
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        )
    )
    components_df = distinct_df.join(
        cluster_fingerprints(distinct_df, max_distance), "fingerprint", "left"
    )
    components_df = stage(
        components_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    return (
        fingerprints_df,
        components_df,
        components_df.groupBy("component").agg(F.min("first").alias("first")),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each component with its smallest ``doc_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows are matched by text, never by a shared id. Rows with a null
    id are still grouped, and ``component_id`` is null only if every id in the group is null. Other columns are
    ignored; empty input gives empty output.
    """
    fingerprints_df, components_df, canonical_df = _compute_duplicate_groups(
        docs, shingle_words, max_distance
    )
    component_ids_df = canonical_df.selectExpr(
        "component", "first.doc_id AS component_id"
    )
    labelled_df = salted_join(
        components_df.drop("first"), component_ids_df, ["component"]
    ).drop("component")
    return salted_join(
        fingerprints_df.drop(*ROW_KEY), labelled_df, ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, ties are broken by text hash, and rows with
    the same id and text are deduplicated.
    """
    canonical_df = _compute_duplicate_groups(docs, shingle_words, max_distance)[
        2
    ].select("first.*")
    return (
        with_row_key(docs)
        .dropDuplicates(ROW_KEY)
        .join(canonical_df, ROW_KEY, "left_semi")
        .select("doc.*")
    )
