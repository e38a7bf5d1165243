-- uses: parsed_alignments
SELECT run_id, count(*) AS read_count, coalesce(sum(length(seq)), 0)::BIGINT AS total_bases,
       coalesce(sum(length(seq)) FILTER (flag & 4 = 0), 0)::BIGINT AS mapped_bases,
       coalesce(sum(list_sum([op.n FOR op IN ops IF op.kind IN ('M', 'I', '=', 'X')])) FILTER (flag & 4 = 0), 0)::BIGINT
           AS cigar_bases,
       max(length(seq))::INTEGER AS max_length, round_even(avg(length(seq)), 0) AS average_read_length,
       sum(list_sum([unicode(qual[i]) - 33 FOR i IN range(1, length(qual) + 1)])) / nullif(sum(length(qual)), 0)
           AS mean_quality,
       count(*) FILTER (flag & 4 = 0 AND mapq = 0) AS mapq0_reads,
       count(*) FILTER (stands_for_pair AND (flag & 48 = 32 AND pos <= mate_pos OR flag & 48 = 16 AND mate_pos <= pos))
           AS inward_pairs,
       count(*) FILTER (stands_for_pair AND (flag & 48 = 32 AND pos > mate_pos OR flag & 48 = 16 AND mate_pos > pos))
           AS outward_pairs,
       count(*) FILTER (stands_for_pair AND flag & 48 IN (0, 48)) AS same_strand_pairs
FROM parsed_alignments
WHERE flag & 2304 = 0
GROUP BY run_id
