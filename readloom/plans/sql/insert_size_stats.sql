-- uses: parsed_alignments
WITH sorted AS (
    SELECT run_id, count(*) AS pairs, list_sort(list(least(abs(tlen::HUGEINT), 8000))) AS sizes,
           sizes[99 * pairs // 100 + 1]::BIGINT AS cutoff
    FROM parsed_alignments
    WHERE stands_for_pair
    GROUP BY run_id
)
SELECT run_id, pairs, cutoff, len(kept) AS kept_pairs,
       round_even(10 * list_sum(kept) / kept_pairs, 0) / 10 AS insert_size_mean,
       round_even(sqrt(100 * (kept_pairs * list_sum([s * s FOR s IN kept]) - list_sum(kept) ** 2)) / kept_pairs, 0) / 10
           AS insert_size_sd
FROM (SELECT *, [s FOR s IN sizes IF s <= cutoff] AS kept FROM sorted)
