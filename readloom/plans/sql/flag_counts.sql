WITH bits AS (
    SELECT *, flag & 2304 = 0 AS is_primary, is_primary AND flag & 1 > 0 AS in_pair, flag & 4 = 0 AS is_mapped,
           in_pair AND flag & 12 = 0 AS both_mapped
    FROM alignments
),
tested AS (
    SELECT run_id, flag & 512 > 0 AS is_failed, unnest(map_entries(MAP {
        'total': true, 'primary': is_primary, 'secondary': flag & 256 > 0, 'supplementary': flag & 2304 = 2048,
        'duplicates': flag & 1024 > 0, 'primary_duplicates': is_primary AND flag & 1024 > 0,
        'mapped': is_mapped, 'primary_mapped': is_primary AND is_mapped,
        'paired': in_pair, 'read1': in_pair AND flag & 64 > 0, 'read2': in_pair AND flag & 128 > 0,
        'properly_paired': in_pair AND is_mapped AND flag & 2 > 0,
        'singletons': in_pair AND is_mapped AND flag & 8 > 0, 'both_mapped': both_mapped,
        'other_contig': both_mapped AND contig != mate_contig,
        'other_contig_mapq5': both_mapped AND contig != mate_contig AND mapq >= 5
    })) AS test
    FROM bits
)
SELECT run_id, test.key AS category,
       count(*) FILTER (test.value AND NOT is_failed) AS passed, count(*) FILTER (test.value AND is_failed) AS failed
FROM tested
GROUP BY ALL
