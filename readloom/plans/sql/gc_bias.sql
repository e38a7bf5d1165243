-- uses: counted_records, genome_letters
WITH windows AS (
    SELECT contig, (position - 1) // 100 AS window_no, (count(*) FILTER (letter IN ('G', 'C')))::INTEGER AS gc_percent
    FROM genome_letters
    WHERE letter IN ('A', 'C', 'G', 'T')
    GROUP BY ALL
    HAVING count(*) = 100
),
levels AS (SELECT gc_percent, count(*) AS windows FROM windows GROUP BY ALL),
runs AS (
    SELECT run_id, histogram(gc_percent) AS by_level, count(*) / (SELECT count(*) FROM windows) AS density
    FROM counted_records r JOIN windows w ON w.contig = r.contig AND window_no = (pos - 1) // 100
    GROUP BY run_id
)
SELECT run_id, gc_percent, windows, coalesce(by_level[gc_percent], 0)::BIGINT AS records,
       records / windows / density AS relative_density
FROM (SELECT *, unnest((SELECT list(levels) FROM levels), recursive := true) FROM runs)
