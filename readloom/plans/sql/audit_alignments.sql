-- uses: parsed_alignments, contig_sequences
WITH records AS (
    SELECT r.*, c.length AS contig_length
    FROM parsed_alignments r LEFT JOIN contig_sequences c USING (contig)
), names AS (
    SELECT run_id, count(*) FILTER (mate = 1) AS firsts, count(*) FILTER (mate = 2) AS seconds,
           any_value(r) FILTER (mate = 1) AS a, any_value(r) FILTER (mate = 2) AS b
    FROM parsed_alignments r
    WHERE flag & 2305 = 1
    GROUP BY run_id, read_name
), verdicts AS (
    SELECT run_id, unnest(map_entries(MAP {
        'mapped_without_place': flag & 4 = 0 AND NOT coalesce(is_aligned, false),
        'unknown_contig': is_aligned AND contig_length IS NULL,
        'past_contig_end': is_aligned AND record_end > contig_length,
        'cigar_length': is_aligned
            AND list_sum([op.n FOR op IN ops IF op.kind IN ('M', 'I', 'S', '=', 'X')] || [0]) != length(seq),
        'quality_length': length(qual) != length(seq)
    })) AS verdict
    FROM records
    UNION ALL
    SELECT run_id, unnest(map_entries(MAP {
        'missing_mate': firsts = 0 OR seconds = 0,
        'repeated_primary': firsts > 1 OR seconds > 1,
        'mates_disagree': firsts = 1 AND seconds = 1 AND (
            a.contig IS DISTINCT FROM b.mate_contig OR a.pos IS DISTINCT FROM b.mate_pos
            OR b.contig IS DISTINCT FROM a.mate_contig OR b.pos IS DISTINCT FROM a.mate_pos
            OR 2 * (a.flag & 4) != b.flag & 8 OR 2 * (b.flag & 4) != a.flag & 8)
    }))
    FROM names
)
SELECT run_id, verdict.key AS rule, count(*) AS checked, count(*) FILTER (verdict.value) AS breaches
FROM verdicts
GROUP BY ALL
