-- uses: sequence_copies
SELECT run_id, mate, leading_bases, copies AS read_count, 100 * copies / all_reads AS share_percent,
       if(100 * copies > all_reads, 'FAIL', 'WARN') AS status
FROM sequence_copies
WHERE 1000 * copies > all_reads
