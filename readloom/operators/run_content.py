"""Run content metrics computed from sequences and k-mers before mapping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from readloom.execution import (
    broadcast_if_small,
    checkpoint,
    get_shuffle_partitions,
    ensure_min_partitions,
)
from readloom.functions.kmers import (
    NO_KMER,
    SEED_LENGTH,
    explode_kmers,
    encode_kmers,
    decode_kmer,
)
from readloom.functions.letters import to_code_point_array, slice_batch
from readloom.functions.tallies import group_rows
from readloom.operators.seeding import SeedIndex

SKETCH_BITS = 14
SIGNATURE_BANDS = 256
BAND_ROWS = 4
BLOCK_MEMBERS = 256

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _sequences(reads: DataFrame) -> DataFrame:
    return reads.filter("seq IS NOT NULL").select("run_id", "seq")


def _split_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in (
        chunk for input_batch in batches for chunk in slice_batch(input_batch)
    ):
        runs, run_indices = group_rows(batch, ["run_id"])
        rows = np.split(
            np.argsort(run_indices, kind="stable"),
            np.cumsum(np.bincount(run_indices))[:-1],
        )
        yield from zip(runs["run_id"], map(batch.take, rows))


def _count_kmers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    codes = encode_kmers(to_code_point_array(batch["seq"]), SEED_LENGTH)
    return np.unique(codes[codes != NO_KMER] >> 1, return_counts=True)


def _partition_kmer_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each batch's k-mers and hash-partition them into their run's buckets, one row per bucket."""
    for run_id, batch in _split_batches_by_run(batches):
        kmers, counts = _count_kmers(batch)
        bucket_ids = (kmers.view(np.uint64) * _HASH_FACTOR >> np.uint64(32)).view(
            np.int64
        ) % batch["buckets"][0].as_py()
        order = np.argsort(bucket_ids, kind="stable")
        buckets, starts = np.unique(bucket_ids[order], return_index=True)
        bounds = np.append(starts, len(order)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(bounds, values[order])
            for values in (kmers, counts.astype(np.int32))
        ]
        yield pa.record_batch(
            [pa.repeat(run_id, len(buckets)), buckets, *list_arrays],
            ["run_id", "bucket", "kmers", "n"],
        )


def _bucket_histogram(rows: pa.Table) -> pa.Table:
    kmers, counts = (pc.list_flatten(rows[name]).to_numpy() for name in ("kmers", "n"))
    totals = np.bincount(np.unique(kmers, return_inverse=True)[1], counts).astype(
        np.int64
    )
    multiplicities, distinct_counts = np.unique(totals, return_counts=True)
    run_ids = pa.repeat(rows["run_id"][0], len(distinct_counts))
    return pa.table(
        {"run_id": run_ids, "multiplicity": multiplicities, "kmers": distinct_counts}
    )


def kmer_histogram(reads: DataFrame, bucket_bases: int = 1 << 22) -> DataFrame:
    """Count the distinct canonical ``kmers`` at each ``multiplicity`` for each run.

    Each run gets one hash bucket per ``bucket_bases`` bases, so a bucket always fits in a task. K-mers are
    counted per batch and shuffled as arrays, which is much cheaper than shuffling one row per k-mer.
    """
    sequences = _sequences(reads)
    bucket_counts = sequences.groupBy("run_id").agg(
        F.expr(f"sum(octet_length(seq)) div {bucket_bases} + 1 AS buckets")
    )
    return (
        sequences.join(broadcast_if_small(bucket_counts), "run_id")
        .mapInArrow(
            _partition_kmer_counts,
            "run_id string, bucket long, kmers array<long>, n array<int>",
        )
        .groupBy("run_id", "bucket")
        .applyInArrow(_bucket_histogram, "run_id string, multiplicity long, kmers long")
        .groupBy("run_id", "multiplicity")
        .agg(F.expr("sum(kmers) AS kmers"))
    )


def estimate_library_complexity(reads: DataFrame) -> DataFrame:
    """Estimate the number of distinct sequences and k-mers in each run using theta sketches.

    Counts are exact up to 16,384, with about 1% error above that. Only the sketches are shuffled, and the
    estimates are unaffected by row order or duplicate rows.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {SKETCH_BITS}))"

    sequences = _sequences(reads).filter("seq != ''")
    sequence_counts = sequences.groupBy("run_id").agg(
        F.expr("count(*) AS read_count"),
        F.expr(f"{approx_distinct_sql('xxhash64(upper(seq))')} AS distinct_sequences"),
    )
    kmer_counts = (
        explode_kmers(sequences)
        .groupBy("run_id")
        .agg(F.expr(f"{approx_distinct_sql('kmer')} AS distinct_kmers"))
    )
    return sequence_counts.join(kmer_counts, "run_id", "left").fillna(
        {"distinct_kmers": 0}
    )


def find_frequent_kmers(reads: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Find k-mers whose frequency within their run exceeds ``1 / one_in``.

    Each batch emits only the k-mers that exceed the threshold within that batch, so ``estimated_count``
    undercounts by at most that fraction of the run's total. K-mers above twice the threshold are always found.
    """

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run_id, batch in _split_batches_by_run(batches):
            kmers, counts = _count_kmers(batch)
            is_frequent = counts * one_in > counts.sum()
            # Emit the batch total under the NO_KMER sentinel, which cannot collide with a real k-mer.
            kmers = np.append(kmers[is_frequent], NO_KMER)
            counts = np.append(counts[is_frequent], counts.sum())
            yield pa.record_batch(
                {"run_id": pa.repeat(run_id, len(kmers)), "kmer": kmers, "n": counts}
            )

    partial_counts = _sequences(reads).mapInArrow(
        count_heavy_hitters, "run_id string, kmer long, n long"
    )
    counts = checkpoint(
        partial_counts.groupBy("run_id", "kmer").agg(
            F.expr("sum(n) AS estimated_count")
        )
    )
    totals = counts.filter(f"kmer = {NO_KMER}").selectExpr(
        "run_id", "estimated_count AS total_kmers"
    )
    return (
        counts.join(broadcast_if_small(totals), "run_id")
        .filter(f"kmer != {NO_KMER} AND estimated_count * {one_in} > total_kmers")
        .withColumn("kmer", decode_kmer("kmer", lit(False)))
    )


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partial MinHash signature per batch and run, with one row per hash function."""
    num_hashes = SIGNATURE_BANDS * BAND_ROWS
    multipliers, increments = np.random.default_rng(0).integers(
        2**64, size=(2, num_hashes), dtype=np.uint64
    ) | np.uint64(1)
    for run_id, batch in _split_batches_by_run(batches):
        digests = np.unique(batch["digest"].to_numpy()).view(np.uint64)[:, None]
        chunks = (digests[start : start + 64] for start in range(0, len(digests), 64))
        minhashes = np.min(
            [
                (chunk * multipliers + increments).view(np.int64).min(axis=0)
                for chunk in chunks
            ],
            axis=0,
        )
        yield pa.record_batch(
            {
                "run_id": pa.repeat(run_id, num_hashes),
                "slot": np.arange(num_hashes),
                "least": minhashes,
            }
        )


def _select_lsh_bands(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(content, bucket)`` for the LSH bands that can identify a similar signature.

    A signature's most common values, up to a ``min_similarity`` fraction, cannot make a pair similar on their
    own (prefix filtering, Chaudhuri et al. 2006). Bands containing only those are dropped, so an organelle or
    contaminant shared by many runs creates no hot bucket. Bands with a value unique to one signature are also dropped.
    """
    minhashes = signatures.selectExpr(
        "content", "posexplode(signature) AS (slot, least)"
    )
    shared_hashes = broadcast_if_small(
        minhashes.groupBy("slot", "least").count().filter("count > 1")
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY content ORDER BY count DESC, slot)"
    )
    return (
        minhashes.join(shared_hashes, ["slot", "least"])
        .selectExpr(
            "*",
            f"{frequency_rank} >= {int(min_similarity * SIGNATURE_BANDS * BAND_ROWS)} AS is_rare",
        )
        .groupBy("content", F.expr(f"slot div {BAND_ROWS}"))
        .agg(
            F.expr("bit_xor(xxhash64(slot, least)) AS bucket"),
            F.expr(f"count(*) = {BAND_ROWS} AND bool_or(is_rare) AS is_telling"),
        )
        .filter("is_telling")
        .select("content", "bucket")
    )


def _candidates(members: DataFrame, block_members: int) -> DataFrame:
    """Return ``content`` pairs ``a < b`` that share a bucket. Large buckets are split into blocks, joined pairwise."""
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    with_block_counts = members.join(bucket_sizes, "bucket").selectExpr(
        "content", "bucket", f"count div {block_members} + 1 AS blocks"
    )

    def build_join_side(alias: str, block_col: str, other_block_col: str) -> DataFrame:
        block_exprs = (
            f"pmod(content, blocks) AS {block_col}",
            f"explode(sequence(0, blocks - 1)) AS {other_block_col}",
        )
        return with_block_counts.selectExpr(
            f"content AS {alias}", "bucket", *block_exprs
        ).repartition(get_shuffle_partitions(members), *join_keys)

    join_keys = ["bucket", "x", "y"]
    pairs = build_join_side("a", "x", "y").join(
        build_join_side("b", "y", "x").hint("merge"), join_keys
    )
    return pairs.filter("a < b").select("a", "b").distinct()


def find_similar_runs(
    reads: DataFrame, min_similarity: float = 0.35, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Find pairs of runs whose sequence sets have a high Jaccard ``similarity``, estimated by MinHash.

    Only signatures that match on a whole band are compared; a pair with similarity 0.5 is missed less than once
    in 100,000 times. Identical signatures are deduplicated for comparison, then expanded back to runs for output.
    """
    digests = reads.filter("seq != ''").selectExpr(
        "run_id", "xxhash64(upper(seq)) AS digest"
    )
    runs = checkpoint(
        digests.sortWithinPartitions("run_id")
        .mapInArrow(_compute_minhashes, "run_id string, slot long, least long")
        .groupBy("run_id", "slot")
        .agg(F.expr("min(least) AS least"))
        .groupBy("run_id")
        .agg(F.expr("sort_array(collect_list(struct(slot, least))).least AS signature"))
        .withColumn("content", xxhash64("signature"))
    )
    signatures = runs.select("content", "signature").distinct()
    run_ids = runs.select("content", "run_id")
    match_count_sql = "size(filter(zip_with(signature_a, signature_b, (x, y) -> x = y), same -> same))"
    similar_pairs = (
        _candidates(
            checkpoint(_select_lsh_bands(signatures, min_similarity)), block_members
        )
        .union(run_ids.selectExpr("content AS a", "content AS b").distinct())
        .join(signatures.toDF("a", "signature_a"), "a")
        .join(signatures.toDF("b", "signature_b"), "b")
        .selectExpr("a", "b", f"{match_count_sql} / size(signature_a) AS similarity")
        .filter(col("similarity") >= min_similarity)
    )
    return (
        similar_pairs.join(run_ids.toDF("a", "one"), "a")
        .join(run_ids.toDF("b", "other"), "b")
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS run_a", "greatest(one, other) AS run_b", "similarity"
        )
    )


def estimate_genome_fraction(
    reads: DataFrame, index: SeedIndex, sample_size: int | None = None
) -> DataFrame:
    """Compute the fraction of each run's reads that have a seed match in the genome.

    Most reads match within three or four seeds, so only the remaining reads have all their seeds looked up. The
    result is exact unless ``sample_size`` is set, which samples about that many sequences per run. Each is sampled
    with probability proportional to its copy count and weighted by the inverse of that probability.
    """
    totals = _sequences(reads).groupBy("run_id").agg(F.expr("count(*) AS read_count"))
    sequences = (
        _sequences(reads)
        .groupBy("run_id", F.expr("upper(seq) AS seq"))
        .agg(F.expr("count(*) AS copies"))
    )
    if sample_size:
        sequences = (
            sequences.join(broadcast_if_small(totals), "run_id")
            .withColumn(
                "weight", F.expr(f"greatest(copies, read_count div {sample_size})")
            )
            .filter("pmod(xxhash64(run_id, seq), weight) < copies")
            .selectExpr("run_id", "seq", "weight AS copies")
        )
    probes = unmatched = checkpoint(
        sequences.withColumn("probe_id", monotonically_increasing_id())
    )
    for step in (2 * SEED_LENGTH, 1):
        seeds = index.matches(
            ensure_min_partitions(unmatched.select("probe_id", "seq")),
            step,
            "left_semi",
        )
        matched = seeds.select("probe_id").distinct()
        unmatched = checkpoint(unmatched.join(matched, "probe_id", "left_anti"))
    return (
        totals.join(
            probes.groupBy("run_id").agg(F.expr("sum(copies) AS probed")), "run_id"
        )
        .join(
            unmatched.groupBy("run_id").agg(F.expr("sum(copies) AS foreign")),
            "run_id",
            "left",
        )
        .selectExpr(
            "run_id",
            "read_count",
            "(probed - coalesce(foreign, 0)) / probed AS matched_share",
        )
    )
