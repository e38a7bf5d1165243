-- uses: position_depths, contig_coverage
WITH windows AS (
    SELECT run_id, contig, length, mean_depth AS contig_depth, unnest(range(1, length + 1, 1000)) AS start_pos
    FROM contig_coverage
),
depths AS (SELECT run_id, contig, (position - 1) // 1000 * 1000 + 1 AS start_pos, depth FROM position_depths)
SELECT run_id, contig, start_pos, least(start_pos + 999, length) AS end_pos, count(depth) AS covered_bases,
       coalesce(sum(depth), 0) / (end_pos - start_pos + 1) AS mean_depth, mean_depth / contig_depth AS relative_depth
FROM windows LEFT JOIN depths USING (run_id, contig, start_pos)
GROUP BY run_id, contig, start_pos, length, contig_depth
