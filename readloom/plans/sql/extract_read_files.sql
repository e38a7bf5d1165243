WITH mates AS (
    SELECT run_id, spot_no, mate, coalesce(nullif(spot_name, ''), run_id || '.' || spot_no) AS read_name,
           if(mate = 1, left(bases, read_lens[1]), substring(bases, read_lens[1]::BIGINT + 1)) AS seq,
           if(mate = 1, left(quals, read_lens[1]), substring(quals, read_lens[1]::BIGINT + 1)) AS qual
    FROM (SELECT *, unnest([1, 2]) AS mate FROM archive_spots)
    WHERE len(read_lens) IN (1, 2) AND list_count(read_lens) = len(read_lens) AND list_min(read_lens) >= 0
      AND list_sum(read_lens) = length(bases) AND length(bases) = length(quals)
)
SELECT *, row_number() OVER (PARTITION BY run_id, mate ORDER BY spot_no) AS record_no FROM mates WHERE seq != ''
