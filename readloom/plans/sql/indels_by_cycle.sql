-- uses: parsed_alignments
WITH sequenced AS (
    SELECT run_id, mate, if(is_reverse, list_reverse(ops), ops) AS steps, generate_subscripts(ops, 1) AS i
    FROM parsed_alignments
    WHERE is_aligned AND flag & 2304 = 0
)
SELECT run_id, mate,
       1 + coalesce(list_sum([o.n FOR o IN steps[:i - 1] IF o.kind IN ('M', 'I', 'S', '=', 'X')]), 0)::BIGINT
           AS base_pos,
       count(*) FILTER (steps[i].kind = 'I') AS insertions, count(*) FILTER (steps[i].kind = 'D') AS deletions
FROM sequenced
WHERE steps[i].kind IN ('I', 'D') AND steps[i].n > 0
GROUP BY ALL
