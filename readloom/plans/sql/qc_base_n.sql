-- uses: read_bases
SELECT run_id, mate, base_pos, count(*) AS bases, count(*) FILTER (letter = 'N') AS n_bases,
       100 * n_bases / bases AS n_percent,
       CASE WHEN 5 * n_bases > bases THEN 'FAIL' WHEN 20 * n_bases > bases THEN 'WARN' ELSE 'PASS' END AS status
FROM read_bases
GROUP BY run_id, mate, base_pos
