WITH split AS (
    SELECT file_name[:-5] AS run_id, line_no, string_split(line, chr(9)) AS f
    FROM delivered_lines
    WHERE regexp_matches(file_name, '.\.sam$') AND NOT starts_with(line, '@')
),
typed AS (
    SELECT *, [try_cast(f[2] AS INTEGER), try_cast(f[4] AS BIGINT), try_cast(f[5] AS INTEGER),
               try_cast(f[8] AS BIGINT), try_cast(f[9] AS BIGINT)] AS n
    FROM split
    WHERE len(f) >= 11 AND list_bool_and([regexp_full_match(f[i], '-?[0-9]+') FOR i IN [2, 4, 5, 8, 9]])
)
SELECT run_id, line_no, f[1] AS read_name, n[1]::INTEGER AS flag, nullif(f[3], '*') AS contig,
       nullif(n[2], 0) AS pos, n[3]::INTEGER AS mapq, nullif(f[6], '*') AS cigar,
       nullif(if(f[7] = '=', f[3], f[7]), '*') AS mate_contig, nullif(n[4], 0) AS mate_pos, n[5] AS tlen,
       nullif(f[10], '*') AS seq, nullif(f[11], '*') AS qual, f[12:] AS tags,
       [tag[6:] FOR tag IN f[12:] IF starts_with(tag, 'RG:Z:')][1] AS read_group
FROM typed
WHERE list_count(n) = 5
