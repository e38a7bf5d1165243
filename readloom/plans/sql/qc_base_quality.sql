-- uses: read_bases
WITH sorted AS (
    SELECT run_id, mate, base_pos, count(*) AS bases, avg(quality) AS mean_quality, list_sort(list(quality)) AS q
    FROM read_bases
    GROUP BY ALL
)
SELECT * EXCLUDE (q), q[(10 * bases + 99) // 100] AS p10, q[(25 * bases + 99) // 100] AS p25,
       q[(50 * bases + 99) // 100] AS p50, q[(75 * bases + 99) // 100] AS p75, q[(90 * bases + 99) // 100] AS p90,
       CASE WHEN p25 < 5 OR p50 < 20 THEN 'FAIL' WHEN p25 < 10 OR p50 < 25 THEN 'WARN' ELSE 'PASS' END AS status
FROM sorted
