-- uses: parsed_alignments
SELECT run_id, read_name, any_value(r) FILTER (flag & 192 = 64) AS a, any_value(r) FILTER (flag & 192 = 128) AS b
FROM (SELECT DISTINCT * FROM parsed_alignments WHERE is_aligned AND flag & 2304 = 0) r
GROUP BY run_id, read_name
HAVING list_sort(list(flag & 192)) = [64, 128]
