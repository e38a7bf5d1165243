SELECT *, if(flag & 128 > 0, 2, 1) AS mate, flag & 16 > 0 AS is_reverse,
       if(regexp_full_match(cigar, '([0-9]{1,9}[MIDNSHP=X])+'),
          [{n: op[:-2]::BIGINT, kind: op[-1]} FOR op IN regexp_extract_all(cigar, '[0-9]+[^0-9]')], NULL) AS ops,
       pos + list_sum([op.n FOR op IN ops IF op.kind IN ('M', 'D', 'N', '=', 'X')])::BIGINT - 1 AS record_end,
       flag & 4 = 0 AND contig IS NOT NULL AND pos >= 1 AND record_end >= pos AS is_aligned,
       flag & (1 + 64 + 4 + 8 + 256 + 2048) = 65 AND contig = mate_contig AS stands_for_pair
FROM alignments
