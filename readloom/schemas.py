"""Schema definitions for the input tables and the run-metrics record."""

ALIGNMENT_SCHEMA = (
    "run_id string, read_name string, flag int, contig string, pos bigint, mapq int, cigar string, "
    "mate_contig string, mate_pos bigint, tlen bigint, seq string, qual string"
)
VERDICT_SCHEMA = "run_id string, mate int, qc_module string, status string"

TABLE_SCHEMAS = {
    "manifest_lines": "line_no bigint, line string",
    "genome_lines": "line_no bigint, line string",
    "gene_models": (
        "gene_id bigint, gene_name string, contig string, start_pos bigint, end_pos bigint, strand string"
    ),
    "archive_spots": (
        "run_id string, spot_no bigint, spot_name string, bases string, quals string, read_lens array<int>"
    ),
    "raw_reads": "run_id string, read_name string, mate int, seq string, qual string",
    "alignments": ALIGNMENT_SCHEMA,
    "delivered_lines": "file_name string, line_no bigint, line string",
    "report_files": "file_name string, run_id string, kind string, body string",
    "qc_archives": "file_name string, run_id string, mate int, zip_bytes binary",
    "metric_files": "file_name string, body string, modified_at timestamp",
    "store_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "failure_log": "run_id string, error_text string, failed_at timestamp",
    "control_pairs": (
        "pair_id bigint, run_id string, "
        "seq_1 string, qual_1 string, origin_contig_1 string, origin_pos_1 bigint, origin_strand_1 string, "
        "seq_2 string, qual_2 string, origin_contig_2 string, origin_pos_2 bigint, origin_strand_2 string"
    ),
}

# Fields of the metrics record that marks a run as complete, in output order.
RECORD_FIELDS = {
    "sample_id": "string",
    "sample_name": "string",
    "total_reads": "bigint",
    "mapped_reads": "bigint",
    "mapping_rate": "double",
    "properly_paired_reads": "bigint",
    "properly_paired_rate": "double",
    "duplicate_reads": "bigint",
    "duplicate_rate": "double",
    "singletons": "bigint",
    "singleton_rate": "double",
    "average_read_length": "double",
    "insert_size_mean": "double",
    "insert_size_sd": "double",
    "idxstats_total_mapped": "bigint",
    "idxstats_ref_with_mapped": "bigint",
    "fastqc_pass": "bigint",
    "fastqc_warn": "bigint",
    "fastqc_fail": "bigint",
    "cram_path": "string",
    "timestamp": "double",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [column.split()[0] for column in schema.split(", ")]
