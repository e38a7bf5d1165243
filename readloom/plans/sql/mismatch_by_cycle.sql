-- uses: compared_bases
SELECT run_id, mate, base_pos, count(*) AS compared, count(*) FILTER (differs) AS mismatches,
       mismatches / compared AS mismatch_rate
FROM compared_bases
GROUP BY run_id, mate, base_pos
