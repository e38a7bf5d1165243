-- uses: position_depths, genome_letters
WITH uncovered AS (
    SELECT *, position - row_number() OVER (PARTITION BY contig ORDER BY position) AS gap
    FROM genome_letters ANTI JOIN position_depths USING (contig, position)
)
SELECT contig, min(position) AS start_pos, max(position) AS end_pos, count(*) AS gap_length,
       count(*) FILTER (letter NOT IN ('A', 'C', 'G', 'T')) AS other_bases
FROM uncovered
GROUP BY contig, gap
