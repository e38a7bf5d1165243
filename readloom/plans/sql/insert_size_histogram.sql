-- uses: parsed_alignments
SELECT run_id, least(abs(tlen::HUGEINT), 8000)::BIGINT AS insert_size, count(*) AS pairs,
       count(*) FILTER (flag & 48 = 32 AND pos <= mate_pos OR flag & 48 = 16 AND mate_pos <= pos) AS inward_pairs,
       count(*) FILTER (flag & 48 = 32 AND pos > mate_pos OR flag & 48 = 16 AND mate_pos > pos) AS outward_pairs,
       count(*) FILTER (flag & 48 IN (0, 48)) AS same_strand_pairs
FROM parsed_alignments
WHERE stands_for_pair
GROUP BY ALL
