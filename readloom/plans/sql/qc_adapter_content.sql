-- uses: usable_reads
WITH found AS (
    SELECT run_id, mate, length(seq) AS read_length,
           unnest(['universal', 'small_rna_3', 'small_rna_5', 'transposase', 'poly_a', 'poly_g']) AS adapter,
           instr(seq, unnest([
               'AGATCGGAAGAG', 'TGGAATTCTCGG', 'GATCGTCGGACT', 'CTGTCTCTTATA', repeat('A', 12), repeat('G', 12)
           ])) AS start
    FROM usable_reads
),
starts AS (
    SELECT run_id, mate, adapter, max(read_length) AS longest, count(*) AS n,
           coalesce(list(start) FILTER (start > 0), []) AS starts
    FROM found
    GROUP BY ALL
)
SELECT run_id, mate, adapter, i::INTEGER AS base_pos, len([s FOR s IN starts IF s <= i]) AS read_count,
       100 * read_count / n AS share_percent,
       CASE WHEN 10 * read_count > n THEN 'FAIL' WHEN 20 * read_count > n THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT *, unnest(range(1, longest + 1)) AS i FROM starts)
