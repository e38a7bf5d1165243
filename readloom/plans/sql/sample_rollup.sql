-- uses: published_records
SELECT sample_name, count(*) AS runs, sum(total_reads)::BIGINT AS total_reads,
       sum(mapped_reads)::BIGINT AS mapped_reads,
       if(sum(total_reads) = 0, 0, sum(mapped_reads) / sum(total_reads)) AS mapping_rate,
       min(mapping_rate) AS min_mapping_rate, max(mapping_rate) AS max_mapping_rate
FROM published_records
WHERE total_reads IS NOT NULL AND mapped_reads IS NOT NULL AND sample_name != 'UNKNOWN'
GROUP BY sample_name
