-- uses: usable_reads
SELECT run_id, mate, read_name, i::INTEGER AS base_pos, seq[i] AS letter, unicode(qual[i]) - 33 AS quality
FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM usable_reads)
