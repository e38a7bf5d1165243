WITH mapped AS (SELECT run_id, mapq FROM alignments WHERE flag & 2308 = 0)
SELECT run_id, level AS mapq, count(*) FILTER (mapped.mapq = level) AS read_count,
       count(*) FILTER (mapped.mapq >= level) / count(*) AS share_at_least
FROM mapped JOIN (SELECT DISTINCT run_id, mapq AS level FROM mapped) USING (run_id)
GROUP BY run_id, level
