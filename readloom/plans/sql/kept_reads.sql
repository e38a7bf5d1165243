SELECT run_id, read_name, mate, upper(seq) AS seq, qual, count(*) OVER own AS used_rows
FROM raw_reads
WHERE mate IN (1, 2) AND length(seq) = length(qual)
WINDOW own AS (PARTITION BY run_id, read_name, mate)
QUALIFY row_number() OVER (own ORDER BY upper(seq), qual) = 1
