-- uses: parsed_alignments, contig_sequences
SELECT parsed_alignments.*, length
FROM parsed_alignments JOIN contig_sequences USING (contig)
WHERE is_aligned AND flag & (256 + 512 + 1024) = 0
