-- uses: usable_reads
WITH reads AS (
    SELECT run_id, mate,
           (200 * length(regexp_replace(seq, '[^GC]', '', 'g')) + length(seq)) // (2 * length(seq)) AS gc
    FROM usable_reads
    WHERE seq != ''
),
histogram AS (
    SELECT run_id, mate, level::INTEGER AS gc_percent, count(*) FILTER (gc = level) AS read_count, count(*) AS n
    FROM (SELECT *, unnest(range(101)) AS level FROM reads)
    GROUP BY ALL
),
centred AS (
    SELECT *, gc_percent - first(gc_percent) OVER (PARTITION BY run_id, mate ORDER BY read_count DESC, gc_percent) AS d
    FROM histogram
),
curve AS (
    SELECT *, sum(read_count * d * d) OVER (PARTITION BY run_id, mate) / (n - 1) AS v,
           if(n = 1 OR v = 0, read_count, n * exp(-d * d / (2 * v)) / sqrt(2 * pi() * v)) AS height,
           if(height < 1e-9, 0, height) AS expected
    FROM centred
)
SELECT run_id, mate, gc_percent, read_count, expected,
       100 * sum(abs(read_count - expected)) OVER (PARTITION BY run_id, mate) / n AS deviation_percent,
       CASE WHEN deviation_percent > 30 THEN 'FAIL' WHEN deviation_percent > 15 THEN 'WARN' ELSE 'PASS' END AS status
FROM curve
