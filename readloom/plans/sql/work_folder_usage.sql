SELECT parts[2] AS run_id, count(*) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       max(modified_at) AS last_modified_at,
       bool_or(parts[2] || '.json' IN (SELECT file_name FROM metric_files)) AS reclaimable
FROM (SELECT *, string_split(file_path, '/') AS parts FROM store_files)
WHERE len(parts) > 2 AND parts[1] = 'work' AND parts[2] != ''
GROUP BY parts[2]
