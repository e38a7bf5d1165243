-- uses: aligned_pairs
WITH mates AS (
    SELECT run_id, read_name, r, if(r.is_reverse, list_reverse(r.ops), r.ops) AS inward
    FROM (SELECT run_id, read_name, unnest([a, b]) AS r FROM aligned_pairs)
),
clipped AS (
    SELECT *, list_position([op.kind IN ('S', 'H') FOR op IN inward], false) AS first_kept,
           coalesce(list_sum([op.n FOR op IN inward[:first_kept - 1]]), 0) AS clips,
           coalesce(list_sum([unicode(r.qual[i]) - 33 FOR i IN range(1, length(r.qual) + 1)]), 0) AS quality
    FROM mates
),
pairs AS (
    SELECT run_id, read_name, sum(quality)::BIGINT AS quality_sum,
           list_sort(list((r.contig, r.is_reverse, if(r.is_reverse, r.record_end + clips, r.pos - clips)))) AS anchors
    FROM clipped
    GROUP BY ALL
)
SELECT run_id, read_name, count(*) OVER copies AS group_size, quality_sum,
       first(read_name) OVER (copies ORDER BY quality_sum DESC, read_name) AS kept_name,
       kept_name != read_name AS is_duplicate
FROM pairs
WINDOW copies AS (PARTITION BY run_id, anchors)
