SELECT run_id, read_name, flag, nullif(contig, '*') AS contig, nullif(pos, 0) AS pos, mapq,
       nullif(cigar, '*') AS cigar, nullif(mate_contig, '*') AS mate_contig, nullif(mate_pos, 0) AS mate_pos, tlen,
       nullif(seq, '*') AS seq, nullif(qual, '*') AS qual, run_id AS read_group
FROM alignments
WHERE NOT regexp_matches(concat(read_name, contig, cigar, mate_contig, seq, qual, run_id), '^@|[\t\n]')
  AND mate_contig IS DISTINCT FROM '=' AND run_id != ''
