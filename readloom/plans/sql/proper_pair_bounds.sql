-- uses: aligned_pairs
WITH sized AS (
    SELECT run_id, a.flag & 2 > 0 AS is_flagged,
           CASE WHEN a.contig = b.contig AND (
                    b.is_reverse AND NOT a.is_reverse AND a.pos <= b.record_end
                    OR a.is_reverse AND NOT b.is_reverse AND b.pos <= a.record_end)
                THEN greatest(a.record_end, b.record_end) - least(a.pos, b.pos) + 1 END AS size
    FROM aligned_pairs
),
bounds AS (
    SELECT run_id, count(*) AS pairs, count(size) AS inward_pairs,
           list(size ORDER BY size NULLS LAST)[(inward_pairs + 3) // 4] AS q1,
           list(size ORDER BY size NULLS LAST)[(3 * inward_pairs + 3) // 4] AS q3,
           greatest(q1 - 3 * (q3 - q1), 1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM sized
    GROUP BY run_id
    HAVING inward_pairs > 0
)
SELECT bounds.*, count(*) FILTER (size BETWEEN low AND high) AS proper_pairs,
       count(*) FILTER (is_flagged != coalesce(size BETWEEN low AND high, false)) AS flag_disagreements
FROM bounds JOIN sized USING (run_id)
GROUP BY ALL
