WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) + 3) // 4 AS record_no
    FROM delivered_lines
    WHERE regexp_matches(file_name, '._[12]\.fastq$')
),
records AS (
    SELECT file_name, record_no, list(line ORDER BY line_no) AS lines,
           CASE WHEN len(lines) < 4 THEN 'truncated'
                WHEN NOT starts_with(lines[1], '@') THEN 'header'
                WHEN NOT starts_with(lines[3], '+') THEN 'separator'
                WHEN length(lines[2]) != length(lines[4]) THEN 'length' END AS error
    FROM numbered
    GROUP BY file_name, record_no
)
SELECT file_name[:-9] AS run_id, file_name[-7]::INTEGER AS mate, record_no,
       if(error IS NULL, regexp_replace(string_split_regex(lines[1][2:], '[ \t]')[1], '/[12]$', ''), NULL)
           AS read_name,
       if(error IS NULL, lines[2], NULL) AS seq, if(error IS NULL, lines[4], NULL) AS qual, error
FROM records
