"""Call single-nucleotide variants from pooled runs.

Nearly all bases match the reference, so mismatches are counted first to find candidate sites, and full allele counts
are computed only at those sites. Both counts use map-side aggregation, regardless of pileup depth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from readloom.execution import stage
from readloom.functions.dna import PHRED_OFFSET
from readloom.functions.letters import INVALID_BASE, to_code_point_array
from readloom.operators.genes import clip_genes_to_contigs
from readloom.operators.genome import Genome
from readloom.operators.intervals import overlap_join
from readloom.operators.mismatches import join_reads_to_reference
from readloom.operators.reads import filter_valid_reads
from readloom.operators.skew import Lookup

MIN_BASE_QUALITY = 20
MIN_MAPQ = 20
MIN_ALT_COUNT = 3
MAX_DEPTH_PER_ALT = 20

_SITE_KEYS = ["contig_id", "pos", "ref", "alt"]
_BIN_BITS = 8


def _extract_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code_points = to_code_point_array(batch["bases"])
        alphabet = pa.array("ACGT")
        read_bases = code_points.base_numbers()
        ref_bases = to_code_point_array(batch["piece"]).base_numbers()
        is_high_quality = (
            to_code_point_array(batch["qualities"]).codes
            >= PHRED_OFFSET + MIN_BASE_QUALITY
        )
        mismatch_idx = np.flatnonzero(
            (read_bases != ref_bases)
            & (np.maximum(read_bases, ref_bases) < INVALID_BASE)
            & is_high_quality
        )
        rows = np.searchsorted(code_points.starts, mismatch_idx, "right") - 1
        pos = (
            batch["piece_pos"].to_numpy()[rows]
            + mismatch_idx
            - code_points.starts[rows]
        )
        columns = [
            batch["contig_id"].take(rows),
            pos,
            alphabet.take(ref_bases[mismatch_idx]),
            alphabet.take(read_bases[mismatch_idx]),
        ]
        yield pa.record_batch(columns, _SITE_KEYS)


def count_alleles(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Compute ``depth``, ``ref_count`` and ``alt_count`` for each candidate site and each run that covers it.

    Only high-quality bases from valid, confidently mapped primary records count. Identical records are deduplicated.
    ``alt`` is the most frequent non-reference base across all runs, with ties broken alphabetically.
    """
    records = filter_valid_reads(alignments).filter(col("mapq") >= MIN_MAPQ).distinct()
    segments = stage(
        join_reads_to_reference(records, genome).drop(
            "mate", "first_base", "direction", "first_cycle"
        )
    )
    candidates = (
        segments.mapInArrow(
            _extract_mismatches, "contig_id int, pos bigint, ref string, alt string"
        )
        .groupBy(*_SITE_KEYS)
        .count()
        .filter(col("count") >= MIN_ALT_COUNT)
        .groupBy("contig_id", "pos", "ref")
        .agg(
            expr("min(struct(-count, alt)).alt AS alt"),
            expr(f"pos >> {_BIN_BITS} AS bin"),
        )
    )
    bins = expr(
        f"explode(sequence(piece_pos >> {_BIN_BITS}, (piece_pos + length(bases) - 1) >> {_BIN_BITS}))"
    )
    return (
        Lookup.of(candidates)
        .join(segments.drop("piece").withColumn("bin", bins), ["contig_id", "bin"])
        .withColumn("place", expr("int(pos - piece_pos + 1)"))
        .filter(
            f"place >= 1 AND ascii(substring(qualities, place, 1)) >= {PHRED_OFFSET + MIN_BASE_QUALITY}"
        )
        .withColumn("base", expr("upper(substring(bases, place, 1))"))
        .filter("base IN ('A', 'C', 'G', 'T')")
        .groupBy(*_SITE_KEYS, "run_id")
        .agg(
            expr("count(*) AS depth"),
            *(
                expr(f"count_if(base = {allele}) AS {allele}_count")
                for allele in ("ref", "alt")
            ),
        )
    )


def aggregate_variant_sites(
    allele_counts: DataFrame, gene_models: DataFrame, genome: Genome
) -> DataFrame:
    """Pool counts across runs, keep sites with an ``alt`` frequency of at least 5%, and count overlapping genes.

    ``allele_counts`` is the materialised output of :func:`count_alleles`.
    """
    sites = stage(
        allele_counts.groupBy(*_SITE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("depth", "ref_count", "alt_count")),
            expr("count(*) AS runs"),
            expr("count_if(alt_count > 0) AS alt_runs"),
        )
        .filter(f"{MAX_DEPTH_PER_ALT} * alt_count >= depth")
    )
    gene_overlaps = overlap_join(
        sites, "pos", "pos", clip_genes_to_contigs(gene_models, genome), on="contig_id"
    )
    gene_counts = gene_overlaps.groupBy("contig_id", "pos").agg(
        expr("count(*) AS genes")
    )
    return sites.join(gene_counts, ["contig_id", "pos"], "left").fillna({"genes": 0})
