"""Alignment store: compressed, coordinate-sorted Parquet, partitioned by run.

Files are range-partitioned by coordinate, so Parquet min/max statistics serve as the position index.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from readloom.execution import broadcast_if_small, create_empty_df, stage
from readloom.functions.cigar import alignment_end
from readloom.paths import (
    exists,
    make_folder,
    resolve_filesystem,
    qualify_path,
    read_chunks,
    write_atomically,
)
from readloom.schemas import ALIGNMENT_SCHEMA, column_names
from readloom.sinks.commits import RunStore, run_partition_value

READ_GROUP_LINE = r"concat('@RG\tID:', run_id, '\tSM:', sample_name, '\tPL:ILLUMINA')"
STORED_ALIGNMENT_SCHEMA = f"{ALIGNMENT_SCHEMA}, score int, edits int, contig_id int, end_pos bigint, read_group string"

# Known contigs sort first in reference order, then unknown contigs by name, then unplaced records.
CONTIG_ORDER = ("contig_id IS NULL", "contig_id", "contig IS NULL", "contig")

_GENOME_MARKER_FILE = "GENOME"


class AlignmentStore(RunStore):
    """Store for alignment records, with per-run commits."""

    def require_genome(self, contigs: DataFrame) -> None:
        """Record the genome's fingerprint on first use, and raise ``ValueError`` on a later mismatch.

        The fingerprint covers contig names, order and lengths.
        """
        fingerprint = str(
            contigs.agg(expr("bit_xor(xxhash64(contig, contig_id, length))")).first()[0]
        ).encode()
        uri = qualify_path(self.spark, self.path)
        if not exists(self.spark, f"{uri}/{_GENOME_MARKER_FILE}"):
            make_folder(uri)
            write_atomically(
                *resolve_filesystem(uri), _GENOME_MARKER_FILE, [fingerprint]
            )
        elif b"".join(read_chunks(f"{uri}/{_GENOME_MARKER_FILE}")) != fingerprint:
            raise ValueError(
                f"{self.path} holds alignments to another genome; use another output root"
            )

    def write(self, records: DataFrame, runs: DataFrame, contigs: DataFrame) -> None:
        """Write and commit ``runs``, given as ``(run_id, sample_name)``, including runs with no records."""
        self.require_genome(contigs)
        read_group = expr(READ_GROUP_LINE).alias("read_group")
        run_metadata = broadcast_if_small(
            runs.select("run_id", read_group, run_partition_value().alias("run"))
        )
        missing_columns = {
            name: lit(None).cast("int")
            for name in ("score", "edits")
            if name not in records.columns
        }
        sort_keys = ["run", "run_id", *map(expr, CONTIG_ORDER), asc_nulls_last("pos")]
        # Use the source partition ID as the last range key to avoid skew from large numbers of unplaced records.
        sorted_records = (
            records.withColumns({**missing_columns, "source": spark_partition_id()})
            .join(run_metadata, "run_id")
            .join(contigs.select("contig", "contig_id"), "contig", "left")
            .repartitionByRange(*sort_keys, "source")
            .withColumn("end_pos", greatest(alignment_end(), "pos"))
            .select(*column_names(STORED_ALIGNMENT_SCHEMA), "run")
            .sortWithinPartitions(*sort_keys)
        )
        with self.batch(run_metadata) as folder:
            sorted_records.write.partitionBy("run").parquet(
                f"{folder}/records", compression="zstd"
            )

    def locations(self) -> DataFrame:
        """``(run_id, cram_path)``: the folder that holds each committed run."""
        path = concat("folder", lit("/records/run="), run_partition_value())
        return self.committed().select("run_id", path.alias("cram_path"))

    def records(self, runs: DataFrame | None = None) -> DataFrame:
        """Read the committed records, optionally filtered to ``runs``."""
        return self.read("records", STORED_ALIGNMENT_SCHEMA, runs)

    def records_with_places(self, runs: DataFrame | None = None) -> DataFrame:
        """Read the records with ``place``, their 1-based coordinate rank within the run. Ties share the lowest rank.

        The files are already sorted, so row numbers are derived from the row index and the row counts of earlier files.
        """
        rows = self.scan("records", STORED_ALIGNMENT_SCHEMA, runs)
        file_stats = rows.groupBy("run_id", "file").agg(
            expr("count(*) AS records"), expr("max(row) AS last_row")
        )
        offset_expr = (
            "sum(records) OVER (PARTITION BY run_id ORDER BY file) - last_row AS shift"
        )
        numbered = rows.join(
            broadcast_if_small(file_stats.selectExpr("run_id", "file", offset_expr)),
            ["run_id", "file"],
        )
        numbered = numbered.selectExpr(
            "*", "shift + row AS number", "struct(run_id, contig, pos) AS position"
        )
        position_stats = numbered.groupBy("position").agg(
            expr("min(number) AS first"), expr("count(*) AS height")
        )
        return numbered.join(
            stage(position_stats.filter("height > 1")), "position", "left"
        ).selectExpr(
            *column_names(STORED_ALIGNMENT_SCHEMA), "coalesce(first, number) AS place"
        )

    def region(
        self, run_id: str, contig: str, start_pos: int, end_pos: int
    ) -> DataFrame:
        """Read one run's records that overlap a region (bounds inclusive), using partition and row group pruning."""
        run_filter = col("run_id") == run_id
        commit = (
            self.committed()
            .filter(run_filter)
            .select("folder", run_partition_value())
            .first()
        )
        if commit is None:
            return create_empty_df(self.spark, STORED_ALIGNMENT_SCHEMA)
        folder, partition_value = commit
        records = self.spark.read.schema(
            f"{STORED_ALIGNMENT_SCHEMA}, run string"
        ).parquet(f"{folder}/records")
        region_filter = (
            (col("contig") == contig)
            & (col("pos") <= end_pos)
            & (col("end_pos") >= start_pos)
        )
        return records.filter(
            (col("run") == partition_value) & run_filter & region_filter
        ).drop("run")
