SELECT run_id, mate, read_name, upper(seq) AS seq, qual FROM raw_reads WHERE length(seq) = length(qual)
