WITH parsed AS (
    SELECT file_name, modified_at, CASE WHEN json_valid(body) THEN body::JSON END AS j
    FROM metric_files
    WHERE ends_with(file_name, '.json')
),
fields AS (
    SELECT file_name, modified_at, unnest(json_keys(j)) AS name, j
    FROM parsed
    WHERE json_type(j, '$.sample_id') = 'VARCHAR' AND (j ->> '$.sample_id') != ''
),
typed AS (
    SELECT DISTINCT file_name, modified_at, name, json_type(j -> name) AS kind, j ->> name AS value FROM fields
),
records AS (
    SELECT file_name, modified_at,
           map(list(name), list(if(kind = 'VARCHAR', value, NULL))) AS s,
           map(list(name), list(if(kind IN ('BIGINT', 'UBIGINT'), try_cast(value AS BIGINT), NULL))) AS n,
           map(list(name), list(if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL))) AS d
    FROM typed
    GROUP BY ALL
)
SELECT file_name, modified_at, s['sample_id'] AS sample_id, s['sample_name'] AS sample_name,
       n['total_reads'] AS total_reads, n['mapped_reads'] AS mapped_reads, d['mapping_rate'] AS mapping_rate,
       n['properly_paired_reads'] AS properly_paired_reads, d['properly_paired_rate'] AS properly_paired_rate,
       n['duplicate_reads'] AS duplicate_reads, d['duplicate_rate'] AS duplicate_rate,
       n['singletons'] AS singletons, d['singleton_rate'] AS singleton_rate,
       d['average_read_length'] AS average_read_length,
       d['insert_size_mean'] AS insert_size_mean, d['insert_size_sd'] AS insert_size_sd,
       n['idxstats_total_mapped'] AS idxstats_total_mapped,
       n['idxstats_ref_with_mapped'] AS idxstats_ref_with_mapped,
       n['fastqc_pass'] AS fastqc_pass, n['fastqc_warn'] AS fastqc_warn, n['fastqc_fail'] AS fastqc_fail,
       s['cram_path'] AS cram_path, d['timestamp'] AS "timestamp"
FROM records
