-- uses: usable_genes, position_depths, contig_coverage
WITH positions AS (
    SELECT gene_id, run_id, contig, mean_depth AS contig_depth, unnest(range(start_pos, last_pos + 1)) AS position
    FROM usable_genes JOIN contig_coverage USING (contig)
)
SELECT gene_id, run_id, count(*) AS gene_length, avg(coalesce(depth, 0)) AS mean_depth,
       count(depth) / count(*) AS breadth, mean_depth / contig_depth AS relative_depth
FROM positions LEFT JOIN position_depths USING (run_id, contig, position)
GROUP BY gene_id, run_id, contig_depth
