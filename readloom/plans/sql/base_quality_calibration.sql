-- uses: compared_bases
-- The isotonic fit at a quality is the least, over starts at or below it, of the greatest pooled rate up to an end
-- at or above it.
WITH counts AS (
    SELECT run_id, reported_quality, count(*) AS compared, count(*) FILTER (differs) AS mismatches
    FROM compared_bases
    WHERE reported_quality IS NOT NULL
    GROUP BY ALL
),
pools AS (
    SELECT run_id, a.reported_quality AS first, b.reported_quality AS last,
           sum(b.mismatches) OVER pool / sum(b.compared) OVER pool AS rate
    FROM counts a JOIN counts b USING (run_id)
    WHERE a.reported_quality <= b.reported_quality
    WINDOW pool AS (PARTITION BY run_id, a.reported_quality ORDER BY b.reported_quality)
),
steepest AS (
    SELECT counts.*, first, max(rate) AS rate
    FROM counts JOIN pools USING (run_id)
    WHERE reported_quality BETWEEN first AND last
    GROUP BY ALL
)
SELECT run_id, reported_quality, compared, mismatches, min(rate) AS error_rate,
       if(error_rate = 0, 60, least(-10 * log10(error_rate), 60)) AS calibrated_quality
FROM steepest
GROUP BY run_id, reported_quality, compared, mismatches
