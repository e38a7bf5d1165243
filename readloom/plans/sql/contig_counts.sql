-- uses: contig_sequences
WITH facts AS (
    SELECT run_id, coalesce(contig, '*') AS name, flag & 4 = 0 AND name != '*' AS is_mapped FROM alignments
    UNION ALL
    SELECT run_id, unnest(list_append((SELECT list(contig) FROM contig_sequences), '*')), NULL
    FROM (SELECT DISTINCT run_id FROM alignments)
)
SELECT run_id, name AS contig, if(name = '*', 0, length) AS length,
       count(*) FILTER (is_mapped) AS mapped, count(*) FILTER (NOT is_mapped) AS unmapped
FROM facts LEFT JOIN contig_sequences ON name = contig
GROUP BY ALL
