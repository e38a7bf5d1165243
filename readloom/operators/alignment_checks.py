"""Validation of stored alignments against format rules and against a second mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, when

from readloom.functions import flags
from readloom.functions.cigar import alignment_end, cigar_length, is_aligned
from readloom.functions.flags import flag_filter_sql, mate_number

MIN_CONFIDENT_MAPQ = 30


def _count_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Return ``(run_id, rule, checked, breaches)`` for each SQL condition. A null result is not a violation."""
    violation_counts = [
        expr(f"count_if({condition}) AS {rule}") for rule, condition in rules.items()
    ]
    per_run = df.groupBy("run_id").agg(expr("count(*) AS checked"), *violation_counts)
    unpivoted = per_run.unpivot(["run_id", "checked"], list(rules), "rule", "breaches")
    return unpivoted.select("run_id", "rule", "checked", "breaches")


def count_record_violations(alignments: DataFrame, contigs: DataFrame) -> DataFrame:
    """Count records that are internally inconsistent or conflict with the reference genome, per run and rule."""
    derived_columns = {
        "is_aligned": is_aligned(),
        "end_pos": alignment_end(),
        "cigar_bases": cigar_length("MIS=X"),
    }
    rules = {
        "mapped_without_place": f"{flag_filter_sql(lacks=flags.UNMAPPED)} AND is_aligned IS NOT TRUE",
        "unknown_contig": "is_aligned AND contig_id IS NULL",
        "past_contig_end": "is_aligned AND end_pos > length",
        "cigar_length": "is_aligned AND cigar_bases != length(seq)",
        "quality_length": "length(qual) != length(seq)",
    }
    return _count_violations(
        alignments.withColumns(derived_columns).join(contigs, "contig", "left"), rules
    )


def count_pair_violations(alignments: DataFrame) -> DataFrame:
    """Count read names whose paired primary records have missing, repeated or inconsistent mates, per run and rule."""
    records = alignments.filter(
        flag_filter_sql(flags.PAIRED, lacks=flags.NOT_PRIMARY)
    ).select(
        "run_id",
        "read_name",
        mate_number().alias("mate"),
        expr(
            f"struct(contig, pos, {flag_filter_sql(flags.UNMAPPED)} AS unmapped) AS place"
        ),
        expr(
            f"struct(mate_contig, mate_pos, {flag_filter_sql(flags.MATE_UNMAPPED)} AS unmapped) AS claim"
        ),
    )
    read_pairs = records.groupBy("run_id", "read_name").agg(
        *(expr(f"count_if(mate = {n}) AS records_{n}") for n in (1, 2)),
        *(
            expr(f"min(if(mate = {n}, {field}, NULL)) AS {field}_{n}")
            for n in (1, 2)
            for field in ("place", "claim")
        ),
    )
    rules = {
        "missing_mate": "least(records_1, records_2) = 0",
        "repeated_primary": "greatest(records_1, records_2) > 1",
        "mates_disagree": "records_1 = 1 AND records_2 = 1 AND (place_1 != claim_2 OR place_2 != claim_1)",
    }
    return _count_violations(read_pairs, rules)


def compare_placements(
    old_alignments: DataFrame, new_alignments: DataFrame
) -> DataFrame:
    """Count placement outcomes per run for reads that have a primary record in both mappings.

    A read counts as ``same_place`` if its two alignments overlap on the same contig and strand. Moves are expected
    within repeats, so only ``confidently_moved`` reads (high MAPQ in both mappings) suggest a mapping error.
    If a read has multiple primary records, the one with the highest MAPQ is used.
    """

    def select_placements(records: DataFrame, side: str) -> DataFrame:
        is_reverse = expr(flag_filter_sql(flags.REVERSE)).alias("reverse")
        placement = struct(
            "mapq", "contig", "pos", alignment_end().alias("end_pos"), is_reverse
        )
        return records.filter(flag_filter_sql(lacks=flags.NOT_PRIMARY)).select(
            "run_id",
            "read_name",
            mate_number().alias("mate"),
            when(is_aligned(), placement).alias(side),
            lit(True).alias(f"in_{side}"),
        )

    same_locus = "old.contig = new.contig AND old.reverse = new.reverse AND old.pos <= new.end_pos AND new.pos <= old.end_pos"
    outcomes = {
        "same_place": same_locus,
        "moved": f"NOT ({same_locus})",
        "confidently_moved": f"NOT ({same_locus}) AND least(old.mapq, new.mapq) >= {MIN_CONFIDENT_MAPQ}",
        "newly_mapped": "old IS NULL AND new IS NOT NULL",
        "newly_unmapped": "old IS NOT NULL AND new IS NULL",
        "never_mapped": "old IS NULL AND new IS NULL",
    }
    return (
        select_placements(old_alignments, "old")
        .unionByName(select_placements(new_alignments, "new"), allowMissingColumns=True)
        .groupBy("run_id", "read_name", "mate")
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "in_old", "in_new")))
        .filter("in_old AND in_new")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS read_count"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcomes.items()
            ),
        )
    )
