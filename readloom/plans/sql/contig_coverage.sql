-- uses: position_depths
SELECT run_id, contig, length, count(*) AS covered_bases, count(*) / length AS breadth,
       sum(depth) / length AS mean_depth, max(depth) AS max_depth
FROM position_depths
GROUP BY run_id, contig, length
