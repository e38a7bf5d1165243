-- uses: load_manifest
WITH paths AS (SELECT file_path FROM store_files),
unfinished AS (
    SELECT run_id, sample_name,
           NOT ('cram/' || run_id || '.cram' IN (FROM paths) AND 'cram/' || run_id || '.cram.crai' IN (FROM paths))
               AS needs_alignment
    FROM load_manifest
    WHERE is_first AND run_id || '.json' NOT IN (SELECT file_name FROM metric_files)
)
SELECT run_id, sample_name,
       needs_alignment AND NOT EXISTS (
           FROM paths WHERE starts_with(file_path || '/', 'work/' || run_id || '/sra/' || run_id || '/')
       ) AS needs_download,
       needs_alignment AND NOT (
           'work/' || run_id || '/fastq/' || run_id || '_1.fastq' IN (FROM paths)
           AND 'work/' || run_id || '/fastq/' || run_id || '_2.fastq' IN (FROM paths)
       ) AS needs_reads,
       needs_alignment AND run_id NOT IN (SELECT run_id FROM qc_archives WHERE mate = 1) AS needs_qc,
       needs_alignment
FROM unfinished
