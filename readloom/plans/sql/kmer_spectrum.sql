WITH kmers AS (
    SELECT run_id, substring(upper(seq), unnest(range(1, length(seq) - 17)), 19) AS kmer FROM raw_reads
),
counted AS (
    SELECT run_id, count(*) AS multiplicity
    FROM kmers
    WHERE regexp_full_match(kmer, '[ACGT]+')
    GROUP BY run_id, least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA')))
)
SELECT run_id, multiplicity, count(*) AS kmers FROM counted GROUP BY ALL
