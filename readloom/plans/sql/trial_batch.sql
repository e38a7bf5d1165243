-- uses: load_manifest
SELECT row_number() OVER (ORDER BY line_no) AS place, line_no, run_id, sample_name,
       CASE WHEN NOT is_first THEN 'repeat'
            WHEN run_id || '.json' IN (SELECT file_name FROM metric_files) THEN 'skip'
            ELSE 'process' END AS action
FROM load_manifest
QUALIFY place <= 50
