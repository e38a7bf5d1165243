-- uses: load_manifest, published_records
WITH cells AS (
    SELECT ['both', 'study', 'instrument', 'all'][grouping(study, instrument) + 1] AS grain, study, instrument,
           count(*) AS runs, count(sample_id) AS finished,
           coalesce(sum(total_reads) FILTER (mapped_reads IS NOT NULL), 0)::BIGINT AS total_reads,
           coalesce(sum(mapped_reads) FILTER (total_reads IS NOT NULL), 0)::BIGINT AS mapped_reads,
           median(insert_size_mean) AS median_insert_size, count(*) FILTER (fastqc_fail > 0) AS qc_failed_runs
    FROM load_manifest LEFT JOIN published_records ON sample_id = run_id
    WHERE is_first
    GROUP BY CUBE (study, instrument)
)
SELECT grain, coalesce(study, '*') AS study, coalesce(instrument, '*') AS instrument, runs, finished,
       total_reads, mapped_reads, if(total_reads = 0, 0, mapped_reads / total_reads) AS mapping_rate,
       median_insert_size, qc_failed_runs
FROM cells
