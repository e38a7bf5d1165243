-- uses: genome_letters
WITH kmers AS (
    SELECT contig, position AS pos,
           string_agg(letter, '') OVER (
               PARTITION BY contig ORDER BY position ROWS BETWEEN CURRENT ROW AND 18 FOLLOWING
           ) AS kmer
    FROM genome_letters
)
SELECT *, count(*) OVER (PARTITION BY kmer) AS occurrences
FROM kmers
WHERE regexp_full_match(kmer, '[ACGT]{19}')
QUALIFY occurrences <= 500
