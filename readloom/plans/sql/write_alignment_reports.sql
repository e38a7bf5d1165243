-- uses: flag_counts, alignment_summary, insert_size_stats, contig_counts
WITH flags AS (SELECT run_id, map(list(category), list(passed)) AS n FROM flag_counts GROUP BY run_id),
contigs AS (
    SELECT run_id, count(*) AS contig_lines, sum(mapped)::BIGINT AS contig_mapped,
           sum(unmapped)::BIGINT AS contig_unmapped
    FROM contig_counts
    GROUP BY run_id
)
SELECT run_id, n['total'] AS total, n['primary_mapped'] AS mapped, n['properly_paired'] AS properly_paired,
       n['singletons'] AS singletons, n['primary_duplicates'] AS duplicate_reads,
       average_read_length AS average_length, insert_size_mean, insert_size_sd,
       contig_lines, contig_mapped, contig_unmapped
FROM flags JOIN contigs USING (run_id)
LEFT JOIN alignment_summary USING (run_id) LEFT JOIN insert_size_stats USING (run_id)
