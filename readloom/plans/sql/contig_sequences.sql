WITH owned AS (
    SELECT line_no, line, max(line_no) FILTER (starts_with(line, '>')) OVER (ORDER BY line_no) AS header_no
    FROM genome_lines
),
entries AS (
    SELECT header_no,
           regexp_extract(max(line) FILTER (line_no = header_no), '^>([^\pZ\t-\r\x{85}]*)', 1) AS contig,
           string_agg(if(line_no = header_no, '', line), '' ORDER BY line_no) AS letters
    FROM owned
    WHERE header_no IS NOT NULL
    GROUP BY header_no
    QUALIFY contig != '' AND header_no = min(header_no) OVER (PARTITION BY contig)
)
SELECT contig, (row_number() OVER (ORDER BY header_no) - 1)::INTEGER AS contig_id,
       upper(regexp_replace(letters, '[\pZ\t-\r\x{85}]', '', 'g')) AS bases, length(bases) AS length
FROM entries
