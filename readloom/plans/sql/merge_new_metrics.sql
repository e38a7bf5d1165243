-- uses: accepted_records
WITH landed AS (
    SELECT *, modified_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' AS is_stored FROM accepted_records
)
SELECT * EXCLUDE (file_name, modified_at, is_stored), file_name,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY sample_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM landed
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY "timestamp" DESC NULLS LAST, modified_at, file_name) = 1
