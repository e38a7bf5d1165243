WITH reads AS (
    SELECT run_id, read_name, if(flag & 128 > 0, 2, 1) AS mate,
           if(flag & 16 > 0, reverse(translate(upper(seq), 'ACGT', 'TGCA')), upper(seq)) AS bases,
           if(flag & 16 > 0, reverse(qual), qual) AS qualities
    FROM alignments
    WHERE flag & 2304 = 0 AND length(seq) = length(qual)
    QUALIFY row_number() OVER (PARTITION BY run_id, read_name, mate ORDER BY bases, qualities) = 1
),
targeted AS (
    SELECT run_id, read_name, mate, bases AS seq, qualities AS qual,
           if(count(*) OVER (PARTITION BY run_id, read_name) = 2, 'paired', 'single') AS target
    FROM reads
)
SELECT *, row_number() OVER (PARTITION BY run_id, target, mate ORDER BY read_name) AS record_no FROM targeted
