-- uses: kept_reads
SELECT run_id, read_name, a.seq AS seq_1, a.qual AS qual_1, b.seq AS seq_2, b.qual AS qual_2,
       CASE WHEN a.mate IS NULL THEN 'only_2' WHEN b.mate IS NULL THEN 'only_1' ELSE 'paired' END AS status,
       coalesce(a.used_rows - 1, 0) + coalesce(b.used_rows - 1, 0) AS extra_rows
FROM (FROM kept_reads WHERE mate = 1) a FULL JOIN (FROM kept_reads WHERE mate = 2) b USING (run_id, read_name)
