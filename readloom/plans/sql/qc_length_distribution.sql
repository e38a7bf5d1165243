-- uses: usable_reads
SELECT *, CASE WHEN bool_or(read_length = 0) OVER own THEN 'FAIL'
               WHEN count(*) OVER own > 1 THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT run_id, mate, length(seq)::INTEGER AS read_length, count(*) AS read_count FROM usable_reads GROUP BY ALL)
WINDOW own AS (PARTITION BY run_id, mate)
