"""Read depth across the genome, computed without materialising a row per position.

Each aligned block emits a +1 delta at its start and a -1 delta after its end, and a running sum turns the deltas
into constant-depth segments. Blocks are first split at tile boundaries and deltas are pre-aggregated by position,
so each window partition has at most about a thousand rows, regardless of depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, inline, length

from readloom.execution import checkpoint, get_shuffle_partitions
from readloom.functions.cigar import is_aligned, aligned_blocks
from readloom.functions.dna import count_letters
from readloom.functions.flags import DUPLICATE, QC_FAILED, SECONDARY, flag_filter_sql
from readloom.operators.genome import TILE_SIZE, Genome
from readloom.operators.ordering import add_running_totals

GC_WINDOW = 100


def filter_coverage_records(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Keep the records that count towards depth and add their contig's ``contig_id`` and ``length``."""
    filtered = alignments.filter(
        flag_filter_sql(lacks=SECONDARY | QC_FAILED | DUPLICATE)
    )
    return filtered.filter(is_aligned()).join(genome.contigs, "contig")


def explode_aligned_blocks(records: DataFrame) -> DataFrame:
    """Return one row per aligned block, from ``block_pos`` to ``block_end``, clipped to the contig length."""
    return (
        records.select("*", inline(aligned_blocks()))
        .filter("block_pos <= length")
        .withColumn("block_end", expr("least(block_pos + block_length - 1, length)"))
    )


def compute_depth_segments(records: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute ``[first, last]`` segments of constant non-zero ``depth``, per ``group_keys`` and ``tile_no``."""
    tiles_sql = f"explode(sequence((block_pos - 1) div {TILE_SIZE}, (block_end - 1) div {TILE_SIZE})) AS tile_no"
    deltas_sql = f"""
        inline(array(struct(greatest(block_pos, tile_no * {TILE_SIZE} + 1) AS first, 1 AS step),
                     struct(least(block_end, (tile_no + 1) * {TILE_SIZE}) + 1 AS first, -1 AS step)))
    """
    tile_window = f"(PARTITION BY {', '.join(group_keys)}, tile_no ORDER BY first)"
    return (
        explode_aligned_blocks(records)
        .selectExpr(*group_keys, "block_pos", "block_end", tiles_sql)
        .selectExpr(*group_keys, "tile_no", deltas_sql)
        .groupBy(*group_keys, "tile_no", "first")
        .agg(expr("sum(step) AS step"))
        .filter("step != 0")
        .selectExpr(
            "* EXCEPT (step)",
            f"lead(first) OVER {tile_window} - 1 AS last",
            f"sum(step) OVER {tile_window} AS depth",
        )
        .filter("depth > 0")
    )


def compute_run_depth_segments(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Compute depth segments per run and contig."""
    return compute_depth_segments(
        filter_coverage_records(alignments, genome), ["run_id", "contig_id"]
    )


def _aggregate_coverage(segments: DataFrame, *extra_keys: str) -> DataFrame:
    return segments.groupBy("run_id", "contig_id", *extra_keys).agg(
        expr("sum(last - first + 1) AS covered_bases"),
        expr("sum(depth * (last - first + 1)) AS summed_depth"),
        expr("max(depth) AS max_depth"),
    )


def coverage_by_contig(segments: DataFrame, genome: Genome) -> DataFrame:
    """Compute coverage breadth and depth per run and contig, omitting contigs that the run does not cover."""
    return (
        _aggregate_coverage(segments)
        .join(genome.contigs, "contig_id")
        .selectExpr(
            "run_id",
            "contig_id",
            "contig",
            "length",
            "covered_bases",
            "covered_bases / length AS breadth",
            "summed_depth / length AS mean_depth",
            "max_depth",
        )
    )


def compute_depth_histogram(segments: DataFrame, genome: Genome) -> DataFrame:
    """Count ``positions`` per run and non-zero depth, with the fraction of the genome at or above that depth."""
    genome_length = genome.contigs.agg(F.sum("length")).scalar()
    cumulative_positions = expr(
        "sum(positions) OVER (PARTITION BY run_id ORDER BY depth DESC)"
    )
    histogram = segments.groupBy("run_id", "depth").agg(
        expr("sum(last - first + 1) AS positions")
    )
    return histogram.withColumn("share_at_least", cumulative_positions / genome_length)


def coverage_by_tile(segments: DataFrame, genome: Genome) -> DataFrame:
    """Compute each run's depth for every tile of its covered contigs, both absolute and relative to the contig mean."""
    tile_coverage = checkpoint(_aggregate_coverage(segments, "tile_no"))
    return (
        tile_coverage.groupBy("run_id", "contig_id")
        .agg(expr("sum(summed_depth) AS contig_depth"))
        .join(genome.contigs, "contig_id")
        .repartition(get_shuffle_partitions(tile_coverage), "run_id", "contig")
        .withColumn(
            "tile_no", expr(f"explode(sequence(0, (length - 1) div {TILE_SIZE}))")
        )
        .join(tile_coverage, ["run_id", "contig_id", "tile_no"], "left")
        .selectExpr(
            "run_id",
            "contig",
            f"tile_no * {TILE_SIZE} + 1 AS start_pos",
            f"least(start_pos + {TILE_SIZE - 1}, length) AS end_pos",
            "coalesce(covered_bases, 0) AS covered_bases",
            "coalesce(summed_depth, 0) / (end_pos - start_pos + 1) AS mean_depth",
            "mean_depth / (contig_depth / length) AS relative_depth",
        )
    )


def find_coverage_gaps(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Find the maximal intervals that no run covers and count the non-ACGT bases in each.

    Gaps are found per tile, then merged across tiles by grouping on the last covered position before them.
    """
    segments_by_tile = (
        compute_depth_segments(
            filter_coverage_records(alignments, genome), ["contig_id"]
        )
        .groupBy("contig_id", "tile_no")
        .agg(expr("sort_array(collect_list(struct(first, last))) AS covered"))
    )
    gap_bounds_sql = """
        inline(zip_with(array_prepend(coalesce(covered.last, array()), bigint(NULL)),
                        array_append(coalesce(covered.first, array()), next_tile),
                        (before, after) -> struct(before, after - 1 AS hole_to)))
    """
    gap_seq = expr(
        "substring(seq, int(hole_from - start_pos + 1), int(hole_to - hole_from + 1))"
    )
    tile_gaps = (
        genome.stretches()
        .join(segments_by_tile, ["contig_id", "tile_no"], "left")
        .withColumn("next_tile", expr("start_pos + length(seq)"))
        .selectExpr("* EXCEPT (covered)", gap_bounds_sql)
        .withColumn("hole_from", expr("coalesce(before + 1, start_pos)"))
        # Keep zero-length gaps at the end of a tile: they carry the last covered position into the next tile.
        .filter("hole_from <= hole_to OR hole_from = next_tile")
        .withColumn("other_bases", length(gap_seq) - count_letters(gap_seq, "ACGT"))
        .drop("seq")
    )
    sort_keys = ["tile_no", "hole_from"]
    return (
        add_running_totals(
            checkpoint(tile_gaps),
            ["contig_id"],
            "tile_no div 1024",
            sort_keys,
            maxima={"gap": "before"},
        )
        .filter("hole_from <= hole_to")
        .groupBy("contig_id", "gap")
        .agg(
            *map(
                expr,
                (
                    "min(hole_from) AS start_pos",
                    "max(hole_to) AS end_pos",
                    "sum(other_bases) AS others",
                ),
            )
        )
        .join(genome.contigs, "contig_id")
        .selectExpr(
            "contig",
            "start_pos",
            "end_pos",
            "end_pos - start_pos + 1 AS gap_length",
            "others AS other_bases",
        )
    )


def compute_gc_bias(alignments: DataFrame, genome: Genome) -> DataFrame:
    """Compute each run's records per genome window by GC percentage, normalised by the run's mean density."""
    gc_windows = checkpoint(
        genome.stretches()
        .withColumn("part", expr(f"explode(sequence(0, {TILE_SIZE // GC_WINDOW - 1}))"))
        .withColumn(
            "letters", expr(f"substring(seq, part * {GC_WINDOW} + 1, {GC_WINDOW})")
        )
        .filter(count_letters("letters", "ACGT") == GC_WINDOW)
        .select(
            "contig_id",
            expr(f"(start_pos - 1) div {GC_WINDOW} + part AS window_no"),
            count_letters("letters", "GC").alias("gc_percent"),
        )
    )
    # Safe to broadcast: one row per GC percentage, regardless of genome size.
    gc_histogram = broadcast(
        gc_windows.groupBy("gc_percent").agg(expr("count(*) AS windows"))
    )
    return (
        filter_coverage_records(alignments, genome)
        .groupBy("run_id", "contig_id", expr(f"(pos - 1) div {GC_WINDOW} AS window_no"))
        .count()
        .join(gc_windows, ["contig_id", "window_no"])
        .groupBy("run_id", "gc_percent")
        .agg(expr("sum(count) AS records"))
        .groupBy("run_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(gc_percent, records))) AS by_level"
            ),
            expr("sum(records) AS all_records"),
        )
        .withColumn("gc_percent", expr(f"explode(sequence(0, {GC_WINDOW}))"))
        .join(gc_histogram, "gc_percent")
        .withColumn(
            "mean_density",
            expr("all_records / sum(windows) OVER (PARTITION BY run_id)"),
        )
        .selectExpr(
            "run_id",
            "gc_percent",
            "windows",
            "coalesce(by_level[gc_percent], 0) AS records",
            "records / windows / mean_density AS relative_density",
        )
    )
