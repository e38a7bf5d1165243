-- uses: records_with_study
SELECT study, row_number() OVER (PARTITION BY study ORDER BY mapping_rate, sample_id)::INTEGER AS place,
       sample_id, sample_name, mapping_rate, total_reads
FROM records_with_study
WHERE mapping_rate IS NOT NULL AND total_reads > 0
QUALIFY place <= 3
