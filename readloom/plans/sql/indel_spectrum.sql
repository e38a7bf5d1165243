-- uses: parsed_alignments
SELECT run_id, op.n AS indel_length,
       count(*) FILTER (op.kind = 'I') AS insertions, count(*) FILTER (op.kind = 'D') AS deletions
FROM (SELECT run_id, unnest(ops) AS op FROM parsed_alignments WHERE is_aligned AND flag & 2304 = 0)
WHERE op.kind IN ('I', 'D') AND op.n > 0
GROUP BY ALL
