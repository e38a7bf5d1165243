-- uses: usable_reads
SELECT run_id, mate, left(seq, 50) AS leading_bases, count(*) AS copies,
       sum(count(*)) OVER own AS all_reads, count(*) OVER own AS all_sequences
FROM usable_reads
WHERE seq != ''
GROUP BY run_id, mate, leading_bases
WINDOW own AS (PARTITION BY run_id, mate)
