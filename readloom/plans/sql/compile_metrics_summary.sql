-- uses: accepted_records
SELECT * EXCLUDE (file_name, modified_at) FROM accepted_records
