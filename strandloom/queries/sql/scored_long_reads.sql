-- Each well-formed long read with its summed quality, score and status.
WITH measured AS (
    SELECT *, length(seq) AS read_length,
           list_sum([ascii(letter) - 33 FOR letter IN string_split(qual, '')])::BIGINT AS quality
    FROM well_formed_long_reads
)
SELECT *, 1000 * quality // (read_length + 5000) AS score,
       CASE WHEN read_length < 1000 THEN 'too_short'
            WHEN 100 * (sum(read_length) FILTER (read_length >= 1000) OVER (isolate ORDER BY score DESC, read_id)
                        - read_length) < 95 * sum(read_length) OVER isolate THEN 'kept'
            ELSE 'low_score' END AS status
FROM measured WINDOW isolate AS (PARTITION BY library_id, sample)
