-- uses: pair_mates
WITH mates AS (
    SELECT run_id, read_name, unnest([1, 2]) AS mate, unnest([seq_1, seq_2]) AS seq, unnest([qual_1, qual_2]) AS qual
    FROM pair_mates
    WHERE status = 'paired'
),
adapters AS (
    SELECT ['AGATCGGAAGAG', 'TGGAATTCTCGG', 'GATCGTCGGACT', 'CTGTCTCTTATA', 'AAAAAAAAAAAA', 'GGGGGGGGGGGG'] AS words
),
inserts AS (
    SELECT *, coalesce(list_min([instr(seq, w) - 1 FOR w IN words IF contains(seq, w)]), length(seq)) AS n
    FROM mates, adapters
),
tails AS (
    SELECT *, sum(if(kept < n, 53 - unicode(qual[kept + 1]), 0)) OVER (own ORDER BY kept DESC) AS shortfall
    FROM (SELECT *, unnest(range(n + 1)) AS kept FROM inserts)
    WINDOW own AS (PARTITION BY run_id, read_name, mate)
),
cut AS (
    FROM tails QUALIFY row_number() OVER (PARTITION BY run_id, read_name, mate ORDER BY shortfall DESC, kept DESC) = 1
)
SELECT run_id, read_name, left(a.seq, a.kept) AS seq_1, left(a.qual, a.kept) AS qual_1,
       left(b.seq, b.kept) AS seq_2, left(b.qual, b.kept) AS qual_2,
       (length(a.seq) - a.n + length(b.seq) - b.n)::INTEGER AS adapter_bases,
       (a.n - a.kept + b.n - b.kept)::INTEGER AS quality_bases,
       if(least(a.kept, b.kept) >= 30, 'kept', 'short') AS status
FROM (FROM cut WHERE mate = 1) a JOIN (FROM cut WHERE mate = 2) b USING (run_id, read_name)
