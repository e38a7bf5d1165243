-- uses: read_bases
WITH tiles AS (
    SELECT run_id, mate, f[5]::INTEGER AS tile, base_pos, count(*) AS bases, avg(quality) AS mean_quality
    FROM (SELECT *, string_split(read_name, ':') AS f FROM read_bases)
    WHERE len(f) >= 7 AND regexp_full_match(f[5], '[0-9]{1,9}')
    GROUP BY ALL
)
SELECT *, avg(mean_quality) OVER (PARTITION BY run_id, mate, base_pos) AS all_tiles_mean,
       CASE WHEN round(all_tiles_mean - mean_quality, 6) > 10 THEN 'FAIL'
            WHEN round(all_tiles_mean - mean_quality, 6) > 5 THEN 'WARN' ELSE 'PASS' END AS status
FROM tiles
