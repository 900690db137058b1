-- Each well-formed long read, once.
SELECT DISTINCT * FROM long_reads
WHERE regexp_full_match(seq, '[ACGTN]+') AND regexp_full_match(qual, '[!-~]+') AND length(seq) = length(qual)
