-- uses: usable_reads
WITH histogram AS (
    SELECT run_id, mate, floor(list_avg([unicode(c) - 33 FOR c IN string_split(qual, '')]))::INTEGER AS mean_quality,
           count(*) AS read_count
    FROM usable_reads
    WHERE seq != ''
    GROUP BY ALL
)
SELECT *,
       first(mean_quality) OVER (PARTITION BY run_id, mate ORDER BY read_count DESC, mean_quality) AS modal_quality,
       CASE WHEN modal_quality < 20 THEN 'FAIL' WHEN modal_quality < 27 THEN 'WARN' ELSE 'PASS' END AS status
FROM histogram
