-- Each well-formed short read, once.
SELECT DISTINCT * FROM short_reads
WHERE regexp_full_match(seq, '[ACGTN]+') AND regexp_full_match(qual, '[!-~]+') AND length(seq) = length(qual)
