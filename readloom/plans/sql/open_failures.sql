SELECT run_id, count(DISTINCT failed_at) AS attempts,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       first(error_text ORDER BY failed_at DESC, error_text DESC NULLS LAST) AS last_error
FROM failure_log
WHERE run_id || '.json' NOT IN (SELECT file_name FROM metric_files)
GROUP BY run_id
