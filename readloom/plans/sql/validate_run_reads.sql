WITH runs AS (
    SELECT run_id, count(*) AS read_rows,
           count(*) FILTER (mate = 1) AS mate_1_rows, count(*) FILTER (mate = 2) AS mate_2_rows,
           count(*) FILTER ((
               mate IN (1, 2) AND length(seq) = length(qual)
               AND regexp_full_match(seq, '[ACGTNacgtn]*') AND regexp_full_match(qual, '[!-~]*')
           ) IS NOT TRUE) AS malformed_rows,
           count(*) - count(DISTINCT (read_name, mate)) AS repeated_rows,
           2 * count(DISTINCT read_name) FILTER (mate IN (1, 2))
               - count(DISTINCT (read_name, mate)) FILTER (mate IN (1, 2)) AS orphans
    FROM raw_reads
    GROUP BY run_id
)
SELECT *, CASE WHEN malformed_rows > 0 THEN 'malformed'
               WHEN mate_1_rows = 0 OR mate_2_rows = 0 THEN 'single_end' ELSE 'ok' END AS status
FROM runs
