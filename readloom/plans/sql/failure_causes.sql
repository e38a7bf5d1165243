-- uses: classified_failures
SELECT command, exit_code, count(*) AS failures, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (file_name IS NULL) AS open_runs, max(failed_at) AS last_failed_at
FROM classified_failures LEFT JOIN metric_files ON file_name = run_id || '.json'
GROUP BY ALL
