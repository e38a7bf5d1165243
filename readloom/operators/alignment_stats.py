"""Per-run statistics of alignment records: flag categories, lengths, insert sizes and contig counts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, when

from readloom.functions.cigar import cigar_length, extract_indels, is_aligned
from readloom.functions.dna import quality_sum
from readloom.functions.flags import (
    DUPLICATE,
    FIRST_MATE,
    MATE_REVERSE,
    MATE_UNMAPPED,
    NOT_PRIMARY,
    PAIRED,
    PROPER_PAIR,
    QC_FAILED,
    REVERSE,
    SECOND_MATE,
    SECONDARY,
    SUPPLEMENTARY,
    UNMAPPED,
    flag_filter_sql,
    mate_number,
)
from readloom.operators.grids import report_grid

UNPLACED = "*"
INSERT_SIZE_CAP = 8000
INSERT_BULK_PERCENT = 99
INSERT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


class FlagCategory(NamedTuple):
    """A flagstat report label and the SQL predicate that selects its records."""

    label: str
    test: str


_BOTH_MAPPED = flag_filter_sql(PAIRED, NOT_PRIMARY | UNMAPPED | MATE_UNMAPPED)
_MATE_ON_OTHER_CONTIG = f"{_BOTH_MAPPED} AND contig != mate_contig"
# Mate 1 represents the pair, which avoids looking up the record for mate 2.
_IS_PAIR_REPRESENTATIVE = (
    f"{_BOTH_MAPPED} AND {flag_filter_sql(FIRST_MATE)} AND contig = mate_contig"
)
_INSERT_SIZE = f"abs(greatest(tlen, {-(2**63 - 1)}))"
_ON_OPPOSITE_STRANDS = f"{flag_filter_sql(REVERSE)} != {flag_filter_sql(MATE_REVERSE)}"
_IS_INWARD_ORIENTED = (
    f"if({flag_filter_sql(REVERSE)}, mate_pos <= pos, pos <= mate_pos)"
)
_ORIENTATION_COUNTS = (
    f"count_if({_IS_PAIR_REPRESENTATIVE} AND {_ON_OPPOSITE_STRANDS} AND {_IS_INWARD_ORIENTED}) AS inward_pairs",
    f"count_if({_IS_PAIR_REPRESENTATIVE} AND {_ON_OPPOSITE_STRANDS} AND NOT {_IS_INWARD_ORIENTED}) AS outward_pairs",
    f"count_if({_IS_PAIR_REPRESENTATIVE} AND NOT {_ON_OPPOSITE_STRANDS}) AS same_strand_pairs",
)

# The order and labels match the lines of a flagstat report.
FLAG_CATEGORIES = {
    "total": FlagCategory("in total (QC-passed reads + QC-failed reads)", "true"),
    "primary": FlagCategory("primary", flag_filter_sql(lacks=NOT_PRIMARY)),
    "secondary": FlagCategory("secondary", flag_filter_sql(SECONDARY)),
    "supplementary": FlagCategory(
        "supplementary", flag_filter_sql(SUPPLEMENTARY, SECONDARY)
    ),
    "duplicates": FlagCategory("duplicates", flag_filter_sql(DUPLICATE)),
    "primary_duplicates": FlagCategory(
        "primary duplicates", flag_filter_sql(DUPLICATE, NOT_PRIMARY)
    ),
    "mapped": FlagCategory("mapped", flag_filter_sql(lacks=UNMAPPED)),
    "primary_mapped": FlagCategory(
        "primary mapped", flag_filter_sql(lacks=NOT_PRIMARY | UNMAPPED)
    ),
    "paired": FlagCategory(
        "paired in sequencing", flag_filter_sql(PAIRED, NOT_PRIMARY)
    ),
    "read1": FlagCategory("read1", flag_filter_sql(PAIRED | FIRST_MATE, NOT_PRIMARY)),
    "read2": FlagCategory("read2", flag_filter_sql(PAIRED | SECOND_MATE, NOT_PRIMARY)),
    "properly_paired": FlagCategory(
        "properly paired", flag_filter_sql(PAIRED | PROPER_PAIR, NOT_PRIMARY | UNMAPPED)
    ),
    "both_mapped": FlagCategory("with itself and mate mapped", _BOTH_MAPPED),
    "singletons": FlagCategory(
        "singletons", flag_filter_sql(PAIRED | MATE_UNMAPPED, NOT_PRIMARY | UNMAPPED)
    ),
    "other_contig": FlagCategory(
        "with mate mapped to a different chr", _MATE_ON_OTHER_CONTIG
    ),
    "other_contig_mapq5": FlagCategory(
        "with mate mapped to a different chr (mapQ>=5)",
        f"{_MATE_ON_OTHER_CONTIG} AND mapq >= 5",
    ),
}


def _flag_count_sql(category: str, qc_failed: bool = False) -> str:
    qc_filter = (
        flag_filter_sql(QC_FAILED) if qc_failed else flag_filter_sql(lacks=QC_FAILED)
    )
    return f"count_if({qc_filter} AND {FLAG_CATEGORIES[category].test})"


def qc_passed_count(category: str) -> Column:
    """Return an aggregate expression that counts the QC-passed records in a flag category."""
    return expr(_flag_count_sql(category))


def _flag_count_aggregates() -> list[Column]:
    def struct_fields_sql(qc_failed: bool) -> str:
        return ", ".join(
            f"'{name}', {_flag_count_sql(name, qc_failed)}" for name in FLAG_CATEGORIES
        )

    return [
        expr(f"named_struct({struct_fields_sql(False)}) AS passed"),
        expr(f"named_struct({struct_fields_sql(True)}) AS failed"),
    ]


def count_flag_categories(alignments: DataFrame) -> DataFrame:
    """Count records per run and flag category, split by QC status into ``passed`` and ``failed`` structs."""
    return alignments.groupBy("run_id").agg(*_flag_count_aggregates())


def _aggregate_read_stats(
    alignments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    is_primary = flag_filter_sql(lacks=NOT_PRIMARY)
    is_primary_mapped = flag_filter_sql(lacks=NOT_PRIMARY | UNMAPPED)
    aggregates = (
        f"count_if({is_primary}) AS read_count",
        "coalesce(sum(length(seq)), 0) AS total_bases",
        f"coalesce(sum(length(seq)) FILTER (WHERE {is_primary_mapped}), 0) AS mapped_bases",
        f"coalesce(sum(aligned_bases) FILTER (WHERE {is_primary_mapped}), 0) AS cigar_bases",
        "max(length(seq)) AS max_length",
        "bround(sum(length(seq)) / nullif(count(seq), 0)) AS average_read_length",
        "try_divide(sum(quality), sum(length(qual))) AS mean_quality",
        f"count_if({is_primary_mapped} AND mapq = 0) AS mapq0_reads",
        *_ORIENTATION_COUNTS,
    )
    return (
        alignments.withColumns(
            {name: when(expr(is_primary), col(name)) for name in ("seq", "qual")}
        )
        .withColumns(
            {"aligned_bases": cigar_length("MI=X"), "quality": quality_sum("qual")}
        )
        .groupBy("run_id")
        .agg(*map(expr, aggregates), *extra_aggregates)
    )


def summarise_reads(alignments: DataFrame) -> DataFrame:
    """Summarise each run's primary records: lengths, base counts, mean quality, MAPQ 0 reads and pair orientations."""
    return _aggregate_read_stats(alignments.filter(flag_filter_sql(lacks=NOT_PRIMARY)))


def summarise_records(alignments: DataFrame) -> DataFrame:
    """Compute the columns of :func:`summarise_reads` and :func:`count_flag_categories` in a single scan."""
    return _aggregate_read_stats(alignments, *_flag_count_aggregates())


def compute_mapq_histogram(alignments: DataFrame) -> DataFrame:
    """Count mapped primary records per run and ``mapq``, with the fraction at or above each value."""
    partition_clause = "PARTITION BY run_id"
    cumulative_share = f"sum(read_count) OVER ({partition_clause} ORDER BY mapq DESC) / sum(read_count) OVER ({partition_clause}) AS share_at_least"
    return (
        alignments.filter(flag_filter_sql(lacks=NOT_PRIMARY | UNMAPPED))
        .groupBy("run_id", "mapq")
        .agg(expr("count(*) AS read_count"))
        .selectExpr("*", cumulative_share)
    )


def _count_indels(alignments: DataFrame, *group_keys: Column) -> DataFrame:
    """Count ``insertions`` and ``deletions`` in aligned primary records, grouped by run and ``group_keys``."""
    return (
        alignments.filter(
            expr(f"{flag_filter_sql(lacks=NOT_PRIMARY)} AND cigar RLIKE '[ID]'")
            & is_aligned()
        )
        .select(
            "run_id",
            "flag",
            cigar_length("MIS=X").alias("read_length"),
            inline(extract_indels()),
        )
        .groupBy("run_id", *group_keys)
        .agg(
            expr("count_if(kind = 'I') AS insertions"),
            expr("count_if(kind = 'D') AS deletions"),
        )
    )


def count_indels_by_length(alignments: DataFrame) -> DataFrame:
    """Count insertions and deletions per run and ``indel_length``."""
    return _count_indels(alignments, col("gap_length").alias("indel_length"))


def count_indels_by_cycle(alignments: DataFrame) -> DataFrame:
    """Count insertions and deletions per run, ``mate`` and sequencing cycle (``base_pos``).

    An insertion is counted at its first base, and a deletion at the next base sequenced.
    """
    bases_after = "read_length - bases_before - if(kind = 'I', gap_length, 0)"
    base_pos = expr(
        f"if({flag_filter_sql(REVERSE)}, {bases_after}, bases_before) + 1 AS base_pos"
    )
    return _count_indels(alignments, mate_number().alias("mate"), base_pos)


def get_insert_sizes(alignments: DataFrame) -> DataFrame:
    """Return ``(run_id, size)`` for each pair with both mates mapped to the same contig."""
    return alignments.filter(_IS_PAIR_REPRESENTATIVE).selectExpr(
        "run_id", f"{_INSERT_SIZE} AS size"
    )


def count_orientations_by_insert_size(alignments: DataFrame) -> DataFrame:
    """Count same-contig ``pairs`` per run and capped ``insert_size``, in total and by orientation."""
    return (
        alignments.filter(_IS_PAIR_REPRESENTATIVE)
        .groupBy(
            "run_id", expr(f"least({_INSERT_SIZE}, {INSERT_SIZE_CAP}) AS insert_size")
        )
        .agg(expr("count(*) AS pairs"), *map(expr, _ORIENTATION_COUNTS))
    )


def compute_insert_size_histogram(alignments: DataFrame) -> DataFrame:
    """Return ``(run_id, size, count)`` for capped insert sizes, with the upper tail trimmed.

    The ``pairs`` column holds the run's total before trimming.
    """
    return (
        get_insert_sizes(alignments)
        .groupBy("run_id", expr(f"least(size, {INSERT_SIZE_CAP}) AS size"))
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY run_id) AS pairs",
            "sum(count) OVER (PARTITION BY run_id ORDER BY size) - count AS smaller",
        )
        .filter(f"100 * smaller <= {INSERT_BULK_PERCENT} * pairs")
        .drop("smaller")
    )


def insert_statistics(alignments: DataFrame) -> DataFrame:
    """Compute each run's insert size mean and standard deviation, using exact sums so that ties round correctly."""
    return (
        compute_insert_size_histogram(alignments)
        .groupBy("run_id", "pairs")
        .agg(
            expr("max(size) AS cutoff"),
            expr("sum(count) AS kept_pairs"),
            expr("sum(CAST(count AS decimal(20)) * size) AS sizes"),
            expr("sum(CAST(count AS decimal(20)) * (size * size)) AS squares"),
        )
        .selectExpr(
            "* EXCEPT (sizes, squares)",
            "bround(double(sizes) / kept_pairs, 1) AS insert_size_mean",
            "bround(sqrt(kept_pairs * squares - sizes * sizes) / kept_pairs, 1) AS insert_size_sd",
        )
    )


def estimate_insert_size_quantiles(
    alignments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate percentiles of the uncapped insert size, per run and overall (``run_id`` '*')."""
    quantiles_sql = ", ".join(
        f"{percentile / 100}D" for percentile in INSERT_PERCENTILES
    )
    return (
        get_insert_sizes(alignments)
        .rollup("run_id")
        .agg(
            expr("count(*) AS pairs"),
            expr(
                f"approx_percentile(size, array({quantiles_sql}), {accuracy}) AS sizes"
            ),
        )
        .selectExpr("run_id", "pairs", "posexplode(sizes) AS (place, insert_size)")
        .selectExpr(
            "coalesce(run_id, '*') AS run_id",
            f"array{INSERT_PERCENTILES}[place] AS percentile",
            "pairs",
            "insert_size",
        )
    )


def contig_tallies(alignments: DataFrame) -> DataFrame:
    """Count ``mapped`` and ``unmapped`` records per run and contig. Unplaced records always count as unmapped."""
    is_mapped = f"contig != '{UNPLACED}' AND {flag_filter_sql(lacks=UNMAPPED)}"
    return (
        alignments.fillna({"contig": UNPLACED})
        .groupBy("run_id", "contig")
        .agg(
            expr(f"count_if({is_mapped}) AS mapped"),
            expr(f"count_if(NOT ({is_mapped})) AS unmapped"),
        )
    )


def build_contig_table(
    contig_counts: DataFrame, runs: DataFrame, contigs: DataFrame
) -> DataFrame:
    """Zero-fill the counts so that each run in ``runs`` has an unplaced row and a row for every reference contig."""
    expected_rows = runs.selectExpr(
        "run_id", f"'{UNPLACED}' AS contig", "int(NULL) AS contig_id", "0L AS length"
    )
    reference_contigs = contigs.filter(f"contig != '{UNPLACED}'")
    expected_rows = expected_rows.unionByName(
        report_grid(runs.select("run_id"), reference_contigs, "contig_id")
    )
    return expected_rows.join(contig_counts, ["run_id", "contig"], "full").fillna(
        0, ["mapped", "unmapped"]
    )


def summarise_contig_counts(contig_counts: DataFrame) -> DataFrame:
    """Compute each run's total mapped records and the number of contig rows with at least one mapped record."""
    return contig_counts.groupBy("run_id").agg(
        expr("try_sum(mapped) AS idxstats_total_mapped"),
        expr("count_if(mapped > 0) AS idxstats_ref_with_mapped"),
    )
