-- uses: position_depths
SELECT run_id, depth, count(*) AS positions,
       sum(count(*)) OVER (PARTITION BY run_id ORDER BY depth DESC) / (SELECT sum(length) FROM contig_sequences)
           AS share_at_least
FROM position_depths
GROUP BY run_id, depth
