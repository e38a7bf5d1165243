-- uses: report_lines
WITH matched AS (
    SELECT file_name, run_id, line_no, regexp_extract(line, '[^\pZ\t-\r\x{85}]+') AS token,
           if(regexp_full_match(token, '[+-]?[0-9]+'), try_cast(token AS BIGINT), NULL) AS n,
           CASE WHEN line LIKE '% in total%' THEN 1
                WHEN line LIKE '% mapped (%' AND line NOT LIKE '%mate mapped%' THEN 2
                WHEN line LIKE '% properly paired (%' THEN 3
                WHEN line LIKE '% singletons (%' THEN 4
                WHEN line LIKE '% duplicates%' THEN 5 END AS fed
    FROM report_lines
    WHERE kind = 'flagstat'
),
reports AS (
    SELECT run_id, bool_or(fed IS NOT NULL AND n IS NULL) AS failed, list({fed: fed, n: n} ORDER BY line_no) AS lines
    FROM matched
    GROUP BY file_name, run_id
)
SELECT run_id, counts[1] AS total, counts[2] AS mapped, counts[3] AS properly_paired, counts[4] AS singletons,
       counts[5] AS duplicate_reads, failed
FROM (
    SELECT *, if(failed, NULL, [coalesce([l.n FOR l IN lines IF l.fed = i][-1], 0) FOR i IN range(1, 6)]) AS counts
    FROM reports
)
