-- uses: read_bases
WITH counts AS (
    SELECT run_id, mate, base_pos, count(*) AS called,
           count(*) FILTER (letter = 'A') AS a, count(*) FILTER (letter = 'C') AS c,
           count(*) FILTER (letter = 'G') AS g, count(*) FILTER (letter = 'T') AS t
    FROM read_bases
    WHERE letter IN ('A', 'C', 'G', 'T')
    GROUP BY ALL
)
SELECT run_id, mate, base_pos, called, 100 * a / called AS a_percent, 100 * c / called AS c_percent,
       100 * g / called AS g_percent, 100 * t / called AS t_percent,
       CASE WHEN 5 * greatest(abs(a - t), abs(g - c)) > called THEN 'FAIL'
            WHEN 10 * greatest(abs(a - t), abs(g - c)) > called THEN 'WARN' ELSE 'PASS' END AS status
FROM counts
