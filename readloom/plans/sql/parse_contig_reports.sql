-- uses: report_lines
WITH split AS (
    SELECT run_id, line_no, string_split(line, chr(9)) AS f,
           [try_cast(regexp_extract(x, '^[\pZ\s]*([+-]?[0-9]+)[\pZ\s]*$', 1) AS BIGINT) FOR x IN f] AS n
    FROM report_lines
    WHERE kind = 'idxstats'
)
SELECT run_id, line_no, f[1] AS contig, n[2] AS length, n[3] AS mapped, n[4] AS unmapped
FROM split
WHERE len(f) >= 4 AND n[3] IS NOT NULL
