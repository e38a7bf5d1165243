-- uses: load_manifest, published_records
WITH runs AS (
    SELECT run_id AS id FROM load_manifest UNION SELECT run_id FROM archive_spots UNION SELECT run_id FROM raw_reads
    UNION SELECT run_id FROM alignments UNION SELECT sample_id FROM published_records
)
SELECT id AS run_id,
       (SELECT count(*) FROM load_manifest WHERE run_id = id) AS manifest_rows,
       (SELECT count(DISTINCT sample_name) FROM load_manifest WHERE run_id = id) AS sample_names,
       (SELECT count(*) FROM archive_spots WHERE run_id = id) AS spots,
       (SELECT count(*) FROM raw_reads WHERE run_id = id) AS read_rows,
       (SELECT count(*) FROM alignments WHERE run_id = id) AS alignment_rows,
       id IN (SELECT sample_id FROM published_records) AS published,
       (SELECT sample_name FROM published_records WHERE sample_id = id)
           != (SELECT sample_name FROM load_manifest WHERE run_id = id AND is_first) AS name_differs
FROM runs
