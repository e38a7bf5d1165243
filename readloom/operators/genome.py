"""Reference genome stored as two tables: contig metadata, and sequences split into overlapping tiles.

No row or task ever holds a whole chromosome in memory.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length, substring

from readloom.execution import broadcast_if_small, checkpoint, get_shuffle_partitions
from readloom.functions.dna import count_letters
from readloom.operators.ordering import block_id_sql, add_running_totals
from readloom.operators.skew import Lookup

TILE_SIZE = 1000
TILE_OVERLAP = 300


@dataclass(frozen=True)
class Genome:
    """A reference genome. ``contigs`` has ``(contig, contig_id, length)`` and a broadcast hint if small enough.

    ``tiles`` has ``(contig_id, tile_no, start_pos, seq)``. A tile starts every ``TILE_SIZE`` positions and
    overlaps the next by ``TILE_OVERLAP`` bases.
    """

    contigs: DataFrame
    tiles: DataFrame
    is_stored: bool = False

    def stretches(self, overlap: int = 0) -> DataFrame:
        """Return the tiles with their overlap trimmed to ``overlap`` bases (none by default)."""
        return self.tiles.withColumn("seq", substring("seq", 1, TILE_SIZE + overlap))

    def with_stored_tiles(self) -> "Genome":
        """Return a copy with checkpointed tiles, for jobs that read them more than once."""
        return Genome(self.contigs, checkpoint(self.tiles), is_stored=True)

    @cached_property
    def bases(self) -> int:
        """Total length of all contigs."""
        return self.contigs.agg(F.sum("length")).first()[0] or 0

    @cached_property
    def tile_lookup(self) -> Lookup:
        """The tiles as a skew-tolerant lookup table, since any number of reads may join to one tile."""
        return Lookup.of(
            self.tiles.withColumnsRenamed({"start_pos": "tile_start", "seq": "tile"}),
            self.is_stored,
        )


def _parse_contig_lines(lines: DataFrame) -> DataFrame:
    """Return each FASTA line's contig, its ``letters`` and the number of bases ``before`` it in the file.

    Each header that starts a contig is followed by an extra row holding its name, so a running maximum
    forward-fills the contig onto every line. Lines under an unnamed or duplicate header are dropped.
    """
    parsed_lines = lines.selectExpr(
        "line_no",
        "startswith(line, '>') AS is_header",
        r"if(startswith(line, '>'), '', upper(regexp_replace(line, r'(?U)\s+', ''))) AS letters",
    )
    contig_headers = (
        lines.filter("startswith(line, '>')")
        .groupBy(expr(r"regexp_extract(line, r'(?U)\A>(\S*)', 1) AS opens"))
        .agg(expr("min(line_no) AS line_no"))
        .filter("opens != ''")
        .selectExpr("*", "true AS is_header", "'' AS letters")
    )
    lines_with_totals = add_running_totals(
        parsed_lines.unionByName(contig_headers, allowMissingColumns=True),
        groups=[],
        block=block_id_sql("line_no"),
        order=["line_no", "opens"],
        sums={
            "letters_read": "length(letters)",
            "contigs_opened": "int(opens IS NOT NULL)",
        },
        maxima={"header": "if(is_header, struct(line_no, opens), NULL)"},
    )
    return lines_with_totals.filter("header.opens IS NOT NULL").selectExpr(
        "header.opens AS contig",
        "int(contigs_opened - 1) AS contig_id",
        "letters_read - length(letters) AS before",
        "letters",
    )


def parse_genome(lines: DataFrame) -> Genome:
    """Parse numbered FASTA lines of any width. Contigs are numbered from 0 in file order; bases are upper-cased."""
    contig_lines = checkpoint(_parse_contig_lines(lines))
    contigs = broadcast_if_small(
        contig_lines.groupBy("contig", "contig_id").agg(
            expr("sum(length(letters)) AS length"), expr("min(before) AS origin")
        )
    )
    tile_length = TILE_SIZE + TILE_OVERLAP
    # Split very long lines first, so that each chunk overlaps at most three tiles.
    chunks = (
        contig_lines.join(contigs.select("contig_id", "origin"), "contig_id")
        .selectExpr(
            "contig_id",
            "before - origin AS line_offset",
            f"posexplode(regexp_extract_all(letters, '(?s).{{1,{TILE_SIZE}}}', 0)) AS (piece_no, piece)",
        )
        .withColumn("offset", expr(f"line_offset + {TILE_SIZE}L * piece_no"))
    )
    tile_numbers_sql = (
        f"sequence(greatest(offset - {TILE_OVERLAP}, 0) div {TILE_SIZE}, "
        f"(offset + length(piece) - 1) div {TILE_SIZE})"
    )
    tiles = (
        chunks.withColumn("tile_no", explode(expr(tile_numbers_sql)))
        .repartition(get_shuffle_partitions(lines), "contig_id", "tile_no")
        .groupBy("contig_id", "tile_no")
        .agg(expr("sort_array(collect_list(struct(offset, piece))) AS pieces"))
        .selectExpr(
            "contig_id",
            "tile_no",
            f"tile_no * {TILE_SIZE} + 1 AS start_pos",
            f"substring(array_join(pieces.piece, ''), int(start_pos - pieces[0].offset), {tile_length}) AS seq",
        )
    )
    return Genome(contigs.drop("origin"), tiles)


def _compute_contig_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_checksums() -> Iterator[tuple[int, str]]:
        tiles = (tile for batch in batches for tile in zip(*batch.to_pydict().values()))
        for contig_id, contig_tiles in groupby(tiles, key=lambda tile: tile[0]):
            digest = hashlib.md5(usedforsecurity=False)
            for _, seq in contig_tiles:
                digest.update(seq.encode())
            yield contig_id, digest.hexdigest()

    for rows in batched(iter_checksums(), 10_000):
        contig_ids, checksums = zip(*rows)
        yield pa.record_batch(
            {"contig_id": pa.array(contig_ids, pa.int32()), "checksum": checksums}
        )


def describe_contigs(genome: Genome) -> DataFrame:
    """Return the contig metadata with ``gc_bases``, ``other_bases`` and the MD5 ``checksum`` of each sequence.

    MD5 cannot be parallelized, so a contig's tiles are streamed in order through one digest, in constant
    memory. This is the only step whose runtime scales with the longest contig.
    """
    trimmed_tiles = genome.stretches()
    composition = trimmed_tiles.groupBy("contig_id").agg(
        F.sum(count_letters("seq", "GC")).alias("gc_bases"),
        F.sum(length("seq") - count_letters("seq", "ACGT")).alias("other_bases"),
    )
    checksums = (
        trimmed_tiles.repartition("contig_id")
        .sortWithinPartitions("contig_id", "tile_no")
        .select("contig_id", "seq")
        .mapInArrow(_compute_contig_checksums, "contig_id int, checksum string")
    )
    empty_defaults = {
        "gc_bases": 0,
        "other_bases": 0,
        "checksum": hashlib.md5(usedforsecurity=False).hexdigest(),
    }
    contig_stats = genome.contigs.join(composition, "contig_id", "left").join(
        checksums, "contig_id", "left"
    )
    return contig_stats.fillna(empty_defaults).select(
        "contig", "contig_id", "length", *empty_defaults
    )


def join_reference_slices(
    intervals: DataFrame, genome: Genome, start_col: str, end_col: str
) -> DataFrame:
    """Join intervals to the tiles they overlap, adding the reference slice ``piece`` and its start ``piece_pos``.

    Intervals must lie within their ``contig_id``. An interval's slices are contiguous and do not overlap.
    Because the tiles do overlap, an interval of up to 301 positions always yields a single slice.
    """
    first_tile = f"({start_col} - 1) div {TILE_SIZE}"
    last_tile = (
        f"greatest({first_tile}, ({end_col} - {TILE_OVERLAP} - 1) div {TILE_SIZE})"
    )
    slice_end = f"if(tile_no = {last_tile}, {end_col}, tile_start + {TILE_SIZE - 1})"
    interval_tiles = intervals.withColumn(
        "tile_no", expr(f"explode(sequence({first_tile}, {last_tile}))")
    )
    return genome.tile_lookup.join(interval_tiles, ["contig_id", "tile_no"]).selectExpr(
        *intervals.columns,
        f"greatest({start_col}, tile_start) AS piece_pos",
        f"substring(tile, int(piece_pos - tile_start + 1), int({slice_end} - piece_pos + 1)) AS piece",
    )
