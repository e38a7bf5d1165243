"""Jobs that load the reference genome and build the tables and indexes needed for mapping."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from readloom.execution import broadcast_staged_if_small, run_concurrently
from readloom.functions.kmers import decode_kmer
from readloom.operators.genome import Genome, describe_contigs, parse_genome
from readloom.operators.seeding import (
    SEED_POSITION_SCHEMA,
    SeedIndex,
    build_seed_index,
    explode_seed_positions,
)
from readloom.operators.structure import find_repeat_families
from readloom.sinks.buckets import read_buckets, write_buckets
from readloom.sinks.commits import SnapshotStore
from readloom.sinks.outputs import Outputs
from readloom.sources.site import Site

_GENOME_FOLDER = "genome"
_BASES_PER_BUCKET = 500_000
_MIN_BUCKETS = 8


def load_genome(site: Site, out: str | None = None) -> Genome:
    """Load the stored genome that the runs under ``out`` were mapped to, or fall back to parsing the site's genome."""
    folder = out and Outputs(site.spark, out).snapshots(_GENOME_FOLDER).current()
    if not folder:
        return parse_genome(site.table("genome_lines"))
    contigs, tiles = (
        SnapshotStore(site.spark, f"{folder}/{table_name}").read()
        for table_name in ("contigs", "tiles")
    )
    return Genome(broadcast_staged_if_small(contigs), tiles, is_stored=True)


@dataclass(frozen=True)
class PreparedGenome:
    """The contig catalogue, tiles and seed index of a site's genome, built under an output root only if missing.

    Tables are namespaced by genome name, so one root can hold several genomes without collisions.
    If the site has no genome, the one that the root's runs were mapped to is used.
    """

    site: Site
    outputs: Outputs

    def _name_in_use(self) -> str | None:
        folder = self.outputs.snapshots(_GENOME_FOLDER).current()
        return folder and folder.rpartition("/")[2]

    @cached_property
    def _name(self) -> str:
        inherited_name = None if self.site.has_genome() else self._name_in_use()
        return inherited_name or self.site.genome_name()

    def _store(self, table_name: str) -> SnapshotStore:
        return self.outputs.snapshots(f"{_GENOME_FOLDER}/{self._name}/{table_name}")

    def _part(self, table_name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        store = self._store(table_name)
        return store.read() if store.current() else store.write(build_fn())

    @cached_property
    def _parsed(self) -> Genome:
        return load_genome(self.site)

    @cached_property
    def contigs(self) -> DataFrame:
        """The stored contig catalogue."""
        return broadcast_staged_if_small(
            self._part("contigs", lambda: self._parsed.contigs)
        )

    @cached_property
    def genome(self) -> Genome:
        """The stored contig catalogue and tiles."""
        return Genome(
            self.contigs,
            self._part("tiles", lambda: self._parsed.tiles),
            is_stored=True,
        )

    @cached_property
    def seeds(self) -> DataFrame:
        """The stored index, with consecutive seeds grouped. An index in the one-row-per-seed format is rebuilt."""
        index = self._part("seeds", lambda: build_seed_index(self.genome))
        return (
            index
            if "minimizer" in index.columns
            else self._store("seeds").write(build_seed_index(self.genome))
        )

    def _places(self) -> DataFrame:
        """Return the stored seed positions, bucketed and sorted by k-mer so that lookups do not shuffle them."""
        store = self._store("places")
        num_buckets = max(self.genome.bases // _BASES_PER_BUCKET, _MIN_BUCKETS)
        if not store.current():
            with store.replace() as folder:
                write_buckets(
                    explode_seed_positions(self.seeds), folder, "kmer", num_buckets
                )
        return read_buckets(
            self.site.spark, store.current(), SEED_POSITION_SCHEMA, "kmer", num_buckets
        )

    @cached_property
    def searchable(self) -> tuple[Genome, SeedIndex]:
        """The genome and its seed index, both stored and ready to be joined with reads."""
        genome = self.genome
        seeds, _ = run_concurrently(
            self.site.spark, lambda: self.seeds, lambda: genome.tile_lookup
        )
        return genome, SeedIndex(seeds, genome.bases, self._places)

    def commit_alignments(self, records: DataFrame, runs: DataFrame) -> None:
        """Set this genome as the current reference for downstream jobs, then commit the runs aligned to it."""
        store = self.outputs.alignments
        if self._name_in_use() != self._name:
            store.require_genome(self.genome.contigs)
            self.outputs.snapshots(_GENOME_FOLDER).make_current(self._name)
        store.write(records, runs, self.contigs)


def load_indexed_genome(site: Site, out: str | None = None) -> tuple[Genome, SeedIndex]:
    """Load the site's genome and seed index from ``out``, building them if missing."""
    return PreparedGenome(site, Outputs.at(site.spark, out)).searchable


def prepare_genome(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    genome_path: str | None = None,
) -> DataFrame:
    """Write the genome's sequences, contig catalogue and seed index once for all runs, and summarise each contig."""
    prepared = PreparedGenome(
        Site(spark, data_dir, genome_path=genome_path), Outputs.at(spark, out)
    )
    seed_counts = (
        explode_seed_positions(prepared.seeds)
        .groupBy("contig_id")
        .agg(expr("count(*) AS seeds"))
    )
    contigs = describe_contigs(prepared.genome)
    return contigs.join(seed_counts, "contig_id", "left").selectExpr(
        *contigs.columns, "coalesce(seeds, 0) AS seeds"
    )


def genome_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split contigs into overlapping tiles so that each read can be compared with its local reference region."""
    genome = load_genome(Site(spark, data_dir))
    return genome.tiles.join(genome.contigs, "contig_id").selectExpr(
        "contig",
        "tile_no",
        "contig_id",
        "start_pos",
        "start_pos + length(seq) - 1 AS end_pos",
        "seq",
    )


def seed_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the genome's 19-mer index, excluding ambiguous and highly repetitive seeds, and return it decoded."""
    prepared = PreparedGenome(Site(spark, data_dir), Outputs.at(spark, out))
    return (
        explode_seed_positions(prepared.seeds)
        .selectExpr("*", "count(*) OVER (PARTITION BY kmer, flipped) AS occurrences")
        .join(prepared.genome.contigs, "contig_id")
        .select(
            "contig",
            "pos",
            decode_kmer("kmer", col("flipped")).alias("kmer"),
            "occurrences",
        )
    )


def repeat_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group genome windows that share sequence into repeat families, where read mapping is ambiguous."""
    return find_repeat_families(load_genome(Site(spark, data_dir)).with_stored_tiles())
