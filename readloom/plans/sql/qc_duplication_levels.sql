-- uses: sequence_copies
SELECT run_id, mate, copies, count(*) AS sequences, copies * count(*) AS read_count,
       100 * (all_reads - all_sequences) / all_reads AS redundant_percent,
       CASE WHEN redundant_percent > 50 THEN 'FAIL' WHEN redundant_percent > 30 THEN 'WARN' ELSE 'PASS' END AS status
FROM sequence_copies
GROUP BY run_id, mate, copies, all_reads, all_sequences
