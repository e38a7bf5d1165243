-- uses: matched_bases
SELECT run_id, contig, length, position, count(*) AS depth FROM matched_bases GROUP BY ALL
