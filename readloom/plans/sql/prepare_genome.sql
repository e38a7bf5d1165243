-- uses: contig_sequences, seed_index
SELECT contig, contig_id, length, length(regexp_replace(bases, '[^GC]', '', 'g')) AS gc_bases,
       length(regexp_replace(bases, '[ACGT]', '', 'g')) AS other_bases, md5(bases) AS checksum,
       (SELECT count(*) FROM seed_index WHERE seed_index.contig = contig_sequences.contig) AS seeds
FROM contig_sequences
