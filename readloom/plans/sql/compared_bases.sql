-- uses: matched_bases, genome_letters
SELECT run_id, mate, if(is_reverse, length(seq) + 1 - read_pos, read_pos)::INTEGER AS base_pos,
       if(length(qual) = length(seq), unicode(qual[read_pos]) - 33, NULL) AS reported_quality,
       upper(seq[read_pos]) != letter AS differs
FROM matched_bases JOIN genome_letters USING (contig, position)
WHERE flag & 2048 = 0 AND is_whole AND letter IN ('A', 'C', 'G', 'T') AND upper(seq[read_pos]) IN ('A', 'C', 'G', 'T')
