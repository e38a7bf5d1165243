WITH split AS (
    SELECT line_no,
           [regexp_replace(field, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
            FOR field IN string_split(line, chr(9))] AS fields
    FROM manifest_lines
    WHERE split_part(line, chr(9), 1) != 'Run'
)
SELECT line_no, fields[1] AS run_id,
       coalesce(nullif(fields[30], ''), 'UNKNOWN') AS sample_name,
       coalesce(nullif(fields[5], ''), 'UNKNOWN') AS study,
       coalesce(nullif(fields[15], ''), 'UNKNOWN') AS instrument,
       line_no = min(line_no) OVER (PARTITION BY fields[1]) AS is_first
FROM split
WHERE fields[1] != ''
