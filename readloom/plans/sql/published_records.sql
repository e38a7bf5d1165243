-- uses: accepted_records
SELECT * FROM accepted_records WHERE file_name = sample_id || '.json'
