-- uses: contig_sequences
SELECT contig, unnest(range(1, length + 1)) AS position, unnest(string_split(bases, '')) AS letter
FROM contig_sequences
WHERE length > 0
