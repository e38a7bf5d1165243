-- uses: kept_reads, seed_index
WITH oriented AS (
    SELECT run_id, read_name, mate, unnest(['+', '-']) AS strand,
           unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS letters
    FROM kept_reads
)
SELECT run_id, read_name, mate, strand, contig, pos - i + 1 AS diagonal, count(*) AS seeds,
       min(i)::INTEGER AS first_offset, max(i)::INTEGER AS last_offset
FROM (SELECT *, unnest(range(1, length(letters) - 17)) AS i FROM oriented)
JOIN seed_index ON kmer = substring(letters, i, 19)
GROUP BY ALL
