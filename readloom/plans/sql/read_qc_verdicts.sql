-- uses: qc_basic_statistics, qc_base_quality, qc_tile_quality, qc_read_quality, qc_base_content, qc_read_gc
-- uses: qc_base_n, qc_length_distribution, qc_duplication_levels, qc_overrepresented, qc_adapter_content
WITH statuses AS (
    SELECT run_id, mate, status, unnest([
        'Basic Statistics', 'Per base sequence quality', 'Per sequence quality scores', 'Per base sequence content',
        'Per sequence GC content', 'Per base N content', 'Sequence Length Distribution',
        'Sequence Duplication Levels', 'Overrepresented sequences', 'Adapter Content'
    ]) AS qc_module FROM qc_basic_statistics
    UNION SELECT run_id, mate, status, 'Per base sequence quality' FROM qc_base_quality
    UNION SELECT run_id, mate, status, 'Per tile sequence quality' FROM qc_tile_quality
    UNION SELECT run_id, mate, status, 'Per sequence quality scores' FROM qc_read_quality
    UNION SELECT run_id, mate, status, 'Per base sequence content' FROM qc_base_content
    UNION SELECT run_id, mate, status, 'Per sequence GC content' FROM qc_read_gc
    UNION SELECT run_id, mate, status, 'Per base N content' FROM qc_base_n
    UNION SELECT run_id, mate, status, 'Sequence Length Distribution' FROM qc_length_distribution
    UNION SELECT run_id, mate, status, 'Sequence Duplication Levels' FROM qc_duplication_levels
    UNION SELECT run_id, mate, status, 'Overrepresented sequences' FROM qc_overrepresented
    UNION SELECT run_id, mate, status, 'Adapter Content' FROM qc_adapter_content
)
SELECT run_id, mate, qc_module, arg_max(status, list_position(['PASS', 'WARN', 'FAIL'], status)) AS status
FROM statuses
GROUP BY ALL
