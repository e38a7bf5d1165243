"""Find hard-to-map regions: genomic repeat families and clusters of discordant read pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from readloom.execution import broadcast_if_small, checkpoint
from readloom.operators.components import connected_components
from readloom.operators.genome import Genome
from readloom.operators.pairs import aligned_pairs
from readloom.operators.seeding import extract_genome_kmers
from readloom.operators.skew import Lookup

REPEAT_WINDOW = 100
REPEAT_KMER_LENGTH = 31
DISCORDANT_DISTANCE = 1000
LINK_DISTANCE = 500


def find_repeat_families(genome: Genome) -> DataFrame:
    """Return each window that shares a k-mer with another, along with its family's first window and size.

    Each window is linked only to the first window containing the same k-mer. This gives the same connected
    components as linking all pairs, with one edge per occurrence.
    """
    # Pack the contig id and window number into the window id so that ids sort in genome order.
    window_kmers = extract_genome_kmers(genome, REPEAT_KMER_LENGTH).selectExpr(
        "kmer", f"shiftleft(bigint(contig_id), 32) + (pos - 1) div {REPEAT_WINDOW} AS a"
    )
    shared_kmers = (
        window_kmers.groupBy("kmer")
        .agg(expr("min(a) AS b"), expr("max(a) AS last"))
        .filter("b < last")
    )
    members = connected_components(
        Lookup.of(shared_kmers.drop("last")).join(window_kmers, ["kmer"])
    )
    families = members.groupBy("component").agg(
        expr("min(node) AS first"), expr("count(*) AS family_windows")
    )

    def decode_window_id(
        df: DataFrame, id_col: str, contig_col: str, start_col: str
    ) -> DataFrame:
        contig_names = genome.contigs.selectExpr(
            "bigint(contig_id) AS contig_id", f"contig AS {contig_col}"
        )
        start_pos = f"({id_col} & {2**32 - 1}) * {REPEAT_WINDOW} + 1 AS {start_col}"
        unpacked = df.selectExpr("*", f"{id_col} >> 32 AS contig_id", start_pos)
        return unpacked.join(contig_names, "contig_id").drop("contig_id")

    windows = decode_window_id(
        members.join(broadcast_if_small(families), "component"),
        "node",
        "contig",
        "start_pos",
    )
    return decode_window_id(windows, "first", "family_contig", "family_start").select(
        "contig", "start_pos", "family_contig", "family_start", "family_windows"
    )


def cluster_discordant_pairs(alignments: DataFrame) -> DataFrame:
    """Cluster discordant read pairs across runs by single linkage, linking pairs that are close at both ends.

    Pairs are binned into a 2D grid in which all points in a cell are linked, so only neighbouring cells are
    compared, never individual pairs. Each cell needs just the minimum and maximum ``pos_b`` at each ``pos_a``.
    """
    cell_size = LINK_DISTANCE + 1
    cell_keys = ["contig_a", "contig_b", "x", "y"]
    points = checkpoint(
        aligned_pairs(alignments, contig=col("contig"), pos=col("pos"))
        .selectExpr("run_id", "least(hit_1, hit_2) AS a", "greatest(hit_1, hit_2) AS b")
        .filter(f"a.contig != b.contig OR b.pos - a.pos > {DISCORDANT_DISTANCE}")
        .selectExpr(
            "run_id",
            "a.contig AS contig_a",
            "a.pos AS pos_a",
            "b.contig AS contig_b",
            "b.pos AS pos_b",
        )
        .selectExpr("*", f"pos_a div {cell_size} AS x", f"pos_b div {cell_size} AS y")
    )
    cells = checkpoint(
        points.groupBy(*cell_keys, "pos_a")
        .agg(expr("min(pos_b) AS low"), expr("max(pos_b) AS high"))
        .groupBy(*cell_keys)
        .agg(expr("collect_list(struct(pos_a, low, high)) AS outline"))
        .withColumn("node", monotonically_increasing_id())
    )
    forward_neighbours = (
        "stack(4, x, y + 1, x + 1, y - 1, x + 1, y, x + 1, y + 1) AS (x, y)"
    )
    within_link_distance = f"""
        exists(own, p -> exists(outline, q ->
            greatest(q.pos_a - p.pos_a, q.low - p.high, p.low - q.high) <= {LINK_DISTANCE}))
    """
    cell_pairs = cells.selectExpr(
        "node AS a", "outline AS own", "contig_a", "contig_b", forward_neighbours
    ).join(cells, cell_keys)
    labels = connected_components(
        cell_pairs.filter(within_link_distance).selectExpr("a", "node AS b")
    )
    clusters = cells.join(labels, "node", "left").selectExpr(
        *cell_keys, "coalesce(component, node) AS cluster"
    )
    return (
        points.join(broadcast_if_small(clusters), cell_keys)
        .groupBy("cluster", "contig_a", "contig_b")
        .agg(
            *(expr(f"min(pos_{end}) AS start_{end}") for end in "ab"),
            *(expr(f"max(pos_{end}) AS end_{end}") for end in "ab"),
            expr("count(*) AS pairs"),
            expr("count(DISTINCT run_id) AS runs"),
        )
        .select(
            "contig_a",
            "start_a",
            "end_a",
            "contig_b",
            "start_b",
            "end_b",
            "pairs",
            "runs",
        )
    )
