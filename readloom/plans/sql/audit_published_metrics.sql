-- uses: published_records
SELECT sample_id, 'missing_field' AS rule FROM published_records
WHERE list_count([
    sample_name, cram_path, "timestamp"::VARCHAR, total_reads::VARCHAR, mapped_reads::VARCHAR,
    mapping_rate::VARCHAR, properly_paired_reads::VARCHAR, properly_paired_rate::VARCHAR,
    duplicate_reads::VARCHAR, duplicate_rate::VARCHAR, singletons::VARCHAR, singleton_rate::VARCHAR,
    idxstats_total_mapped::VARCHAR, idxstats_ref_with_mapped::VARCHAR,
    fastqc_pass::VARCHAR, fastqc_warn::VARCHAR, fastqc_fail::VARCHAR]) < 17
UNION ALL
SELECT sample_id, 'count_order' FROM published_records
WHERE mapped_reads > total_reads OR duplicate_reads > total_reads
   OR properly_paired_reads::HUGEINT + singletons > mapped_reads
UNION ALL
SELECT sample_id, 'rate' FROM published_records
WHERE abs(mapping_rate - if(total_reads = 0, 0, mapped_reads / total_reads)) > 1e-9
   OR abs(properly_paired_rate - if(total_reads = 0, 0, properly_paired_reads / total_reads)) > 1e-9
   OR abs(duplicate_rate - if(total_reads = 0, 0, duplicate_reads / total_reads)) > 1e-9
   OR abs(singleton_rate - if(total_reads = 0, 0, singletons / total_reads)) > 1e-9
UNION ALL
SELECT sample_id, 'contig_total' FROM published_records WHERE idxstats_total_mapped < mapped_reads
UNION ALL
SELECT sample_id, 'empty_run' FROM published_records WHERE total_reads = 0
