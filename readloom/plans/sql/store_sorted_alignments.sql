-- uses: contig_sequences, load_manifest
SELECT run_id,
       rank() OVER (PARTITION BY run_id ORDER BY contig_id NULLS LAST, contig NULLS LAST, pos NULLS LAST) AS place,
       read_name, flag, contig, contig_id, pos,
       concat_ws(chr(9), '@RG', 'ID:' || run_id, 'SM:' || coalesce(sample_name, 'UNKNOWN'), 'PL:ILLUMINA') AS read_group
FROM alignments
LEFT JOIN contig_sequences USING (contig) LEFT JOIN (FROM load_manifest WHERE is_first) USING (run_id)
