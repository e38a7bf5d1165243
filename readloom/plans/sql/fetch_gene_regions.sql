-- uses: parsed_alignments
SELECT gene_id, run_id, read_name, flag, pos, record_end,
       least(record_end, end_pos) - greatest(pos, start_pos) + 1 AS overlap_bases
FROM parsed_alignments JOIN gene_models USING (contig)
WHERE is_aligned AND start_pos BETWEEN 1 AND end_pos AND pos <= end_pos AND record_end >= start_pos
