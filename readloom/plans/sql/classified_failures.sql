WITH parsed AS (
    SELECT DISTINCT *,
           regexp_extract(error_text, '^Command failed \((-?[0-9]{1,9})\): ([^ \t-\r]+)', ['code', 'word']) AS found
    FROM failure_log
)
SELECT run_id, failed_at, if(found.word != '', found.word, 'other') AS command,
       coalesce(try_cast(found.code AS INTEGER), 0) AS exit_code
FROM parsed
