"""Seeding, the first step of mapping: join read k-mers to genome k-mers.

Where a read maps depends only on its sequence, and in a cohort that covers one genome thousands of times most
sequences are duplicates. Each distinct sequence is therefore searched once, keyed by a bigint ``seq_id``.

A read has about as many k-mers as bases, so neither side is shuffled as individual k-mers. Both are partitioned by
minimizer as super-k-mers (runs of consecutive k-mers), and matches are aggregated by diagonal before the next shuffle.

The number of candidates per read grows with genome size. Operators that do not need the full list look up only which
genome shards contain a read's seeds, then find the candidates within each shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from readloom.execution import DENSE, can_broadcast, get_shuffle_partitions, stage
from readloom.functions.hashing import mix64
from readloom.functions.kmer_runs import (
    split_superkmers,
    expand_superkmers,
    expand_counts,
    remove_kmers,
)
from readloom.functions.kmers import NO_KMER, SEED_LENGTH, explode_kmers, encode_kmers
from readloom.functions.letters import MAX_SLICE_BYTES, to_code_point_array, slice_batch
from readloom.operators.genome import Genome
from readloom.operators.parcels import (
    Tables,
    deduplicate_by_key,
    shuffle_and_apply,
    pack_rows,
)

MAX_OCCURRENCES = 500
SKEW_SAMPLE_FRACTION = 0.001
HOT_KMER_THRESHOLD = 1_000

# Each hot k-mer has at most 2 * MAX_OCCURRENCES positions, which bounds the broadcast size.
_MAX_HOT_KMERS = 1_000
# Per-task memory limits: genome bases of seeds, sequences whose candidates are merged, and buffered matches.
_BASES_PER_BUCKET = 2_000_000
_SEQUENCES_PER_BLOCK = 1 << 15
_MAX_BUFFERED_MATCHES = 1 << 18
_MIN_BUCKETS = 32
_MASK_BITS = 64

_SUPERKMER_SCHEMA = "contig_id int, pos long, minimizer int, kmers int, letters long"
SEED_POSITION_SCHEMA = "kmer bigint, flipped boolean, contig_id int, pos bigint"
_CANDIDATE_KEY_TYPES = {
    "seq_id": "long",
    "read_length": "int",
    "reverse": "boolean",
    "contig_id": "int",
    "diagonal": "long",
}
_SHARD_MASK_COLUMNS = ["seq_id", "word", "mask"]


def extract_genome_kmers(genome: Genome, k: int) -> DataFrame:
    """Return ``(contig_id, pos, kmer, flipped)`` for each k-mer in the genome."""
    kmers = explode_kmers(genome.stretches(overlap=k - 1).drop("tile_no"), k)
    return kmers.selectExpr(
        "contig_id", "start_pos + offset - 1 AS pos", "kmer", "flipped"
    )


def _add_genome_positions(
    segments: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray,
    superkmers: dict[str, np.ndarray],
) -> pa.Table:
    """Add ``contig_id`` and ``pos`` to super-k-mers, based on the coordinates of their source segments."""
    contig_ids, positions = (
        segments[name].to_numpy()[rows] for name in ("contig_id", "pos")
    )
    return pa.table({"contig_id": contig_ids, "pos": positions + offsets, **superkmers})


def _extract_genome_superkmers(tables: Tables, buckets: int) -> Iterator[pa.Table]:
    for tiles in (
        chunk for table in tables for chunk in slice_batch(table, MAX_SLICE_BYTES)
    ):
        superkmers = _add_genome_positions(
            tiles, *split_superkmers(to_code_point_array(tiles["seq"].combine_chunks()))
        )
        yield superkmers.append_column(
            "address", pa.array(superkmers["minimizer"].to_numpy() % buckets)
        )


def _drop_repetitive_kmers(tables: Tables, max_occurrences: int) -> Iterator[pa.Table]:
    superkmers = pa.concat_tables(tables)
    superkmer_counts = superkmers.group_by(
        ["letters", "kmers"], use_threads=False
    ).aggregate([([], "count_all")])
    rows, _, codes = expand_superkmers(superkmer_counts)
    codes, inverse = np.unique(codes, return_inverse=True)
    repetitive_codes = codes[
        np.bincount(inverse, superkmer_counts["count_all"].to_numpy()[rows])
        > max_occurrences
    ]
    return (
        _add_genome_positions(chunk, *remove_kmers(chunk, repetitive_codes))
        for chunk in slice_batch(superkmers)
    )


def build_seed_index(
    genome: Genome, max_occurrences: int = MAX_OCCURRENCES
) -> DataFrame:
    """Index the genome as super-k-mers starting at ``pos``, dropping k-mers seen more than ``max_occurrences`` times.

    Identical super-k-mers are counted together, so satellite repeats are never fully expanded.
    """
    tiles = genome.stretches(overlap=SEED_LENGTH - 1).selectExpr(
        "contig_id", "start_pos AS pos", "seq"
    )
    buckets = max(genome.bases // _BASES_PER_BUCKET, get_shuffle_partitions(tiles))
    superkmers = pack_rows(tiles, partial(_extract_genome_superkmers, buckets=buckets))
    return shuffle_and_apply(
        superkmers,
        partial(_drop_repetitive_kmers, max_occurrences=max_occurrences),
        _SUPERKMER_SCHEMA,
    )


def _places(superkmers: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    rows, offsets, codes = expand_superkmers(superkmers)
    contig_ids, positions = (
        superkmers[name].to_numpy()[rows] for name in ("contig_id", "pos")
    )
    return {
        "kmer": codes >> 1,
        "flipped": codes & 1 == 1,
        "contig_id": contig_ids,
        "pos": positions + offsets,
    }


def explode_seed_positions(superkmers: DataFrame) -> DataFrame:
    """Expand an index's super-k-mers into one ``(kmer, flipped, contig_id, pos)`` row per seed."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(_places(batch)) for batch in batches)

    return superkmers.mapInArrow(expand_batches, SEED_POSITION_SCHEMA)


@dataclass(frozen=True)
class SeedIndex:
    """Seed index for a genome of length ``bases``, stored as super-k-mers in ``runs``.

    Looking up individual k-mers requires one row per seed, bucketed by ``kmer``. That table is several times
    larger, so it is loaded lazily through ``load_places``.
    """

    runs: DataFrame
    bases: int
    load_places: Callable[[], DataFrame]

    @cached_property
    def places(self) -> DataFrame:
        """The materialised table of all seed positions."""
        return self.load_places()

    @cached_property
    def is_small(self) -> bool:
        """Whether the index can be broadcast. Measured, as Spark assumes exploded k-mers are no larger than the reads."""
        return can_broadcast(self.places)

    def matches(
        self, sequences: DataFrame, step: int = 1, how: str = "inner"
    ) -> DataFrame:
        """Join every ``step``-th k-mer of the materialised ``sequences``, with ``read_flipped``, to its positions.

        A large index is already bucketed, so only the read k-mers are shuffled. Hot k-mers would skew a
        bucket, so their few positions are broadcast instead.
        """
        seed_positions = self.places
        probes = explode_kmers(sequences, step=step).withColumnRenamed(
            "flipped", "read_flipped"
        )
        if self.is_small:
            return probes.join(broadcast(seed_positions), "kmer", how)
        if not (hot_kmers := _find_hot_kmers(sequences, step)):
            return probes.join(seed_positions.hint("merge"), "kmer", how)
        is_hot = f"kmer IN ({', '.join(map(str, hot_kmers))})"
        merge_joined = probes.filter(f"NOT {is_hot}").join(
            seed_positions.hint("merge"), "kmer", how
        )
        return merge_joined.union(
            probes.filter(is_hot).join(
                broadcast(seed_positions.filter(is_hot)), "kmer", how
            )
        )


def _find_hot_kmers(sequences: DataFrame, step: int) -> list[int]:
    """Estimate the most frequent k-mers from a sample. This affects only the join strategy, never the result."""
    counts = (
        explode_kmers(
            sequences.select("seq").sample(SKEW_SAMPLE_FRACTION, seed=0), step=step
        )
        .groupBy("kmer")
        .count()
    )
    return [
        row.kmer
        for row in counts.filter(col("count") >= HOT_KMER_THRESHOLD)
        .orderBy(desc("count"))
        .head(_MAX_HOT_KMERS)
    ]


def distinct_sequences(reads: DataFrame) -> DataFrame:
    """Return ``(seq_id, seq)`` for each distinct sequence of at least seed length, materialised to keep ids stable.

    Rows are shuffled in packed batches because Spark's shuffle codec barely compresses bases. Scans ``reads`` twice.
    """
    sequences = deduplicate_by_key(
        reads.filter(f"length(seq) >= {SEED_LENGTH}").select("seq"), ["seq"]
    )
    return stage(
        sequences.selectExpr("monotonically_increasing_id() AS seq_id", "seq"), DENSE
    )


def _hash_block_ids(seq_ids: np.ndarray) -> np.ndarray:
    """Group consecutive ids into blocks and hash the block ids so that blocks are evenly distributed."""
    return (
        mix64((seq_ids // _SEQUENCES_PER_BLOCK).astype(np.uint64)) >> np.uint64(1)
    ).astype(np.int64)


def to_blocks(tables: Tables) -> Iterator[pa.Table]:
    """Add an ``address`` shuffle key that routes each row to the block of its ``seq_id``."""
    return (
        table.append_column(
            "address", pa.array(_hash_block_ids(table["seq_id"].to_numpy()))
        )
        for table in tables
    )


def _extract_read_superkmers(
    tables: Tables, buckets: int, shares: int, kept: list[str]
) -> Iterator[pa.Table]:
    for sequences in (
        chunk for table in tables for chunk in slice_batch(table, MAX_SLICE_BYTES)
    ):
        code_points = to_code_point_array(sequences["seq"].combine_chunks())
        rows, offsets, superkmers = split_superkmers(code_points)
        seq_ids = sequences["seq_id"].to_numpy()[rows]
        lengths = code_points.lengths[rows].astype(np.int32)
        shuffle_keys = (
            superkmers.pop("minimizer") % buckets * shares
            + _hash_block_ids(seq_ids) % shares
        )
        read_columns = {
            "seq_id": seq_ids,
            "read_length": lengths,
            "offset": offsets.astype(np.int32),
        }
        yield pa.table(
            {
                "address": shuffle_keys,
                **{name: read_columns[name] for name in kept},
                **superkmers,
            }
        )


def _partition_by_minimizer(
    sequences: DataFrame, superkmers: DataFrame, genome_size: int, kept: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Pack read super-k-mers (with their ``kept`` columns) and genome ``superkmers`` into batches by minimizer.

    If there are fewer genome buckets than cores, the sequences are salted and each bucket is replicated per salt.
    """
    buckets = max(genome_size // _BASES_PER_BUCKET, _MIN_BUCKETS)
    num_salts = -(-sequences.sparkSession.sparkContext.defaultParallelism // buckets)
    first_key = f"minimizer % {buckets} * {num_salts}"
    seeds = superkmers.selectExpr(
        "* EXCEPT (minimizer)",
        f"explode(sequence({first_key}, {first_key} + {num_salts - 1})) address",
    )
    probes = pack_rows(
        sequences.select("seq_id", "seq"),
        partial(_extract_read_superkmers, buckets=buckets, shares=num_salts, kept=kept),
    )
    return probes, pack_rows(seeds)


def _join_sorted_kmers(
    query_kmers: np.ndarray, sorted_kmers: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of every match between ``query_kmers`` and ``sorted_kmers``, in bounded chunks."""
    # Search in sorted order for CPU cache locality.
    order = np.argsort(query_kmers)
    starts = np.empty_like(query_kmers)
    ends = np.empty_like(query_kmers)
    starts[order], ends[order] = (
        np.searchsorted(sorted_kmers, query_kmers[order], side)
        for side in ("left", "right")
    )
    matched = np.flatnonzero(ends > starts)
    counts = ends - starts
    for probes in np.split(
        matched,
        np.flatnonzero(np.diff(np.cumsum(counts[matched]) // _MAX_BUFFERED_MATCHES))
        + 1,
    ):
        probe_idx, match_offsets = expand_counts(counts[probes])
        yield probes[probe_idx], starts[probes][probe_idx] + match_offsets


def _aggregate_by_diagonal(matches: pa.Table) -> pa.Table:
    aggregations = {"seeds": "sum", "first_offset": "min", "last_offset": "max"}
    grouped = matches.group_by(list(_CANDIDATE_KEY_TYPES), use_threads=False).aggregate(
        list(aggregations.items())
    )
    return grouped.rename_columns(
        {f"{name}_{agg}": name for name, agg in aggregations.items()}
    )


def _encode_last_offset(candidates: pa.Table) -> pa.Table:
    """Encode ``last_offset`` as the number of unseeded offsets in the span, which is usually 0 and compresses well."""
    first, last, seeds = (
        candidates[name].to_numpy() for name in ("first_offset", "last_offset", "seeds")
    )
    return candidates.drop_columns("last_offset").append_column(
        "unseeded", pa.array(last - first + 1 - seeds)
    )


def _decode_last_offset(candidates: pa.Table) -> pa.Table:
    last = (
        sum(
            candidates[name].to_numpy()
            for name in ("first_offset", "seeds", "unseeded")
        )
        - 1
    )
    return candidates.drop_columns("unseeded").append_column(
        "last_offset", pa.array(last, pa.int32())
    )


def sort_seeds_by_kmer(seed_positions: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sort the ``SEED_POSITION_SCHEMA`` columns by ``kmer`` for binary search."""
    order = np.argsort(seed_positions["kmer"])
    return {name: values[order] for name, values in seed_positions.items()}


def _candidates(
    seq_ids: np.ndarray,
    lengths: np.ndarray,
    kmers: tuple[np.ndarray, ...],
    seed_positions: dict[str, np.ndarray],
) -> Iterator[pa.Table]:
    """Yield partial candidate aggregates for ``kmers``, given as arrays of sequence rows, offsets and codes."""
    rows, offsets, codes = kmers
    for probe_idx, seed_idx in _join_sorted_kmers(codes >> 1, seed_positions["kmer"]):
        row = rows[probe_idx]
        offset = offsets[probe_idx]
        reverse = (codes[probe_idx] & 1) != seed_positions["flipped"][seed_idx]
        oriented_offsets = (
            np.where(reverse, lengths[row] - SEED_LENGTH - offset, offset).astype(
                np.int32
            )
            + 1
        )
        diagonals = seed_positions["pos"][seed_idx] - oriented_offsets + 1
        key_columns = (
            seq_ids[row],
            lengths[row],
            reverse,
            seed_positions["contig_id"][seed_idx],
            diagonals,
        )
        seed_columns = {
            "seeds": np.ones_like(probe_idx),
            "first_offset": oriented_offsets,
            "last_offset": oriented_offsets,
        }
        yield _aggregate_by_diagonal(
            pa.table(dict(zip(_CANDIDATE_KEY_TYPES, key_columns)) | seed_columns)
        )


def find_local_candidates(
    sequences: pa.Table, seed_positions: dict[str, np.ndarray]
) -> pa.Table:
    """Compute :func:`find_candidates` rows within one task, from ``(seq_id, seq)`` and sorted seed positions."""
    code_points = to_code_point_array(sequences["seq"].combine_chunks())
    kmers = (
        code_points.per_letter(np.arange(len(sequences))),
        code_points.offsets(),
        encode_kmers(code_points, SEED_LENGTH),
    )
    kmers = tuple(values[kmers[-1] != NO_KMER] for values in kmers)
    partial_candidates = _candidates(
        sequences["seq_id"].to_numpy(),
        code_points.lengths.astype(np.int32),
        kmers,
        seed_positions,
    )
    return _aggregate_by_diagonal(pa.concat_tables(partial_candidates))


def _match_superkmers(tables: Tables, genome_runs: pa.Table) -> Iterator[pa.Table]:
    """Join the k-mers in one bucket and key the partial candidates by sequence block."""
    seed_positions = sort_seeds_by_kmer(_places(genome_runs))
    for superkmers in (
        chunk for table in tables for chunk in slice_batch(table, 8 * MAX_SLICE_BYTES)
    ):
        seq_ids, lengths, superkmer_offsets = (
            superkmers[name].to_numpy() for name in ("seq_id", "read_length", "offset")
        )
        rows, offsets, codes = expand_superkmers(superkmers)
        partial_candidates = _candidates(
            seq_ids,
            lengths,
            (rows, superkmer_offsets[rows] + offsets, codes),
            seed_positions,
        )
        yield from to_blocks(map(_encode_last_offset, partial_candidates))


def _merge_partial_candidates(tables: Tables) -> list[pa.Table]:
    merged = []
    for table in tables:
        merged = [
            _aggregate_by_diagonal(
                pa.concat_tables([*merged, _decode_last_offset(table)])
            )
        ]
    return merged


def find_candidates(sequences: DataFrame, index: SeedIndex) -> DataFrame:
    """Find all exact seed matches on both strands, grouped by ``diagonal`` (the implied read start position).

    ``first_offset`` and ``last_offset`` are relative to the oriented read.
    """
    probes, seeds = _partition_by_minimizer(
        sequences, index.runs, index.bases, ["seq_id", "read_length", "offset"]
    )
    column_types = _CANDIDATE_KEY_TYPES | {
        "seeds": "long",
        "first_offset": "int",
        "last_offset": "int",
    }
    return shuffle_and_apply(
        shuffle_and_apply(probes, _match_superkmers, lookup=seeds),
        _merge_partial_candidates,
        ", ".join(map(" ".join, column_types.items())),
    )


def _union_shard_masks(
    keys: np.ndarray, words: np.ndarray, masks: np.ndarray
) -> list[np.ndarray]:
    """Union the shard bitmasks for each key and word, in sorted order. Each word covers ``_MASK_BITS`` shards."""
    order = np.lexsort((words, keys))
    keys, words = keys[order], words[order]
    group_starts = np.flatnonzero(
        np.diff(keys, prepend=-1) | np.diff(words, prepend=-1)
    )
    return [
        keys[group_starts],
        words[group_starts],
        np.bitwise_or.reduceat(masks[order], group_starts),
    ]


def _match_shards(tables: Tables, genome_runs: pa.Table) -> Iterator[pa.Table]:
    """Join the k-mers in one bucket and key each sequence's shard bitmasks by sequence block."""
    rows, _, codes = expand_superkmers(genome_runs)
    words, bits = np.divmod(genome_runs["shard"].to_numpy()[rows], _MASK_BITS)
    kmers, words, masks = _union_shard_masks(
        codes >> 1, words, 1 << bits.astype(np.int64)
    )
    for superkmers in (
        chunk for table in tables for chunk in slice_batch(table, 8 * MAX_SLICE_BYTES)
    ):
        rows, _, codes = expand_superkmers(superkmers)
        seq_ids = superkmers["seq_id"].to_numpy()[rows]
        for probe_idx, seed_idx in _join_sorted_kmers(codes >> 1, kmers):
            yield from to_blocks(
                [
                    pa.table(
                        _union_shard_masks(
                            seq_ids[probe_idx], words[seed_idx], masks[seed_idx]
                        ),
                        _SHARD_MASK_COLUMNS,
                    )
                ]
            )


def _explode_shard_masks(tables: Tables, sequences: pa.Table) -> Iterator[pa.Table]:
    shard_masks = _union_shard_masks(
        *(column.to_numpy() for column in pa.concat_tables(tables).columns)
    )
    sorted_sequences = sequences.sort_by("seq_id").combine_chunks()
    for chunk in slice_batch(
        pa.table(shard_masks, _SHARD_MASK_COLUMNS), MAX_SLICE_BYTES
    ):
        seq_ids, words, masks = (column.to_numpy() for column in chunk.columns)
        rows, bits = np.nonzero(masks[:, None] >> np.arange(_MASK_BITS) & 1)
        bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
        shards = words[rows] * _MASK_BITS + bits
        shard_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), shards.astype(np.int32)
        )
        yield sorted_sequences.take(
            np.searchsorted(sorted_sequences["seq_id"], seq_ids)
        ).append_column("shards", shard_lists)


def find_shards(sequences: DataFrame, index: SeedIndex, shard_sql: str) -> DataFrame:
    """Return ``(seq_id, seq, shard)`` for each shard with a seed match for a sequence, backed by a staged table.

    ``shard_sql`` is a SQL expression for the zero-based shard of each super-k-mer in the index. Shards are shuffled
    as bitmasks, so the cost of a seed does not depend on how many positions it has.
    """
    superkmers = index.runs.selectExpr(
        "minimizer", "kmers", "letters", f"int({shard_sql}) AS shard"
    )
    probes, seeds = _partition_by_minimizer(
        sequences, superkmers, index.bases, ["seq_id"]
    )
    shard_masks = shuffle_and_apply(probes, _match_shards, lookup=seeds)
    packed_sequences = pack_rows(sequences.select("seq_id", "seq"), to_blocks)
    shard_lists = shuffle_and_apply(
        shard_masks,
        _explode_shard_masks,
        "seq_id long, seq string, shards array<int>",
        lookup=packed_sequences,
    )
    return stage(shard_lists, DENSE).selectExpr(
        "seq_id", "seq", "explode(shards) AS shard"
    )
