-- The verdict on each well-formed long read.
SELECT library_id, sample, read_id, read_length, score, status FROM scored_long_reads
