-- uses: counted_records
WITH blocks AS (
    SELECT *, ops[i].n AS n,
           pos + coalesce(list_sum([o.n FOR o IN ops[:i - 1] IF o.kind IN ('M', 'D', 'N', '=', 'X')]), 0) AS on_genome,
           1 + coalesce(list_sum([o.n FOR o IN ops[:i - 1] IF o.kind IN ('M', 'I', 'S', '=', 'X')]), 0) AS on_read,
           list_sum([o.n FOR o IN ops IF o.kind IN ('M', 'I', 'S', '=', 'X')]) = length(seq) AS is_whole
    FROM (SELECT *, generate_subscripts(ops, 1) AS i FROM counted_records)
    WHERE ops[i].kind IN ('M', '=', 'X')
)
SELECT run_id, contig, length, flag, mate, is_reverse, is_whole, seq, qual,
       (on_genome + step)::BIGINT AS position, (on_read + step)::INTEGER AS read_pos
FROM (SELECT *, unnest(range(least(n, length - on_genome + 1)::BIGINT)) AS step FROM blocks)
