-- uses: load_manifest, published_records
SELECT published_records.*, coalesce(study, 'UNKNOWN') AS study
FROM published_records LEFT JOIN load_manifest ON run_id = sample_id AND is_first
