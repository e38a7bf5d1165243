-- uses: contig_sequences
SELECT gene_id, contig, start_pos, least(end_pos, length) AS last_pos
FROM gene_models JOIN contig_sequences USING (contig)
WHERE start_pos >= 1 AND start_pos <= end_pos AND start_pos <= length
