-- uses: usable_genes, counted_records, contig_coverage
WITH counts AS (
    SELECT gene_id, run_id, contig, count(*) FILTER (pos BETWEEN start_pos AND last_pos) AS observed, count(*) AS own
    FROM usable_genes JOIN counted_records USING (contig)
    GROUP BY ALL
),
predicted AS (
    SELECT *, own * sum(observed) OVER gene / sum(own) OVER gene AS expected
    FROM counts
    WINDOW gene AS (PARTITION BY gene_id)
)
SELECT gene_id, run_id, observed, expected,
       round(2 * sqrt(observed + 3 / 8) - 2 * sqrt(expected + 3 / 8), 6) AS score,
       CASE WHEN score < -3.5 THEN 'loss' WHEN score > 3.5 THEN 'gain' ELSE 'normal' END AS verdict
FROM predicted SEMI JOIN contig_coverage USING (run_id, contig)
