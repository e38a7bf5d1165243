-- uses: contig_sequences
SELECT contig, start_pos // 1000 AS tile_no, contig_id, start_pos, least(start_pos + 1299, length) AS end_pos,
       substring(bases, start_pos, 1300) AS seq
FROM (SELECT *, unnest(range(1, length + 1, 1000)) AS start_pos FROM contig_sequences)
