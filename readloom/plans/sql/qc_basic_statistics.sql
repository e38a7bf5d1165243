-- uses: usable_reads
SELECT run_id, mate, count(*) AS read_count, sum(length(seq))::BIGINT AS bases,
       min(length(seq))::INTEGER AS min_length, max(length(seq))::INTEGER AS max_length,
       100 * sum(length(regexp_replace(seq, '[^GC]', '', 'g')))
           / nullif(sum(length(regexp_replace(seq, '[^ACGT]', '', 'g'))), 0) AS gc_percent,
       'PASS' AS status
FROM usable_reads
GROUP BY run_id, mate
