-- uses: report_lines
WITH figures AS (
    SELECT file_name, run_id, line_no, string_split(line, chr(9)) AS f,
           regexp_extract(f[-1], '^[\pZ\s]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\pZ\s]*$', 1) AS number,
           if(len(f) >= 3 AND f[1] = 'SN' AND number != '', f[2], NULL) AS label
    FROM report_lines
    WHERE kind = 'samtools_stats'
)
SELECT run_id,
       (arg_max(number, line_no) FILTER (label = 'average length:'))::DOUBLE AS average_length,
       (arg_max(number, line_no) FILTER (label = 'insert size average:'))::DOUBLE AS insert_size_mean,
       (arg_max(number, line_no) FILTER (label = 'insert size standard deviation:'))::DOUBLE AS insert_size_sd
FROM figures
GROUP BY file_name, run_id
