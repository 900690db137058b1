-- Repeats, malformed reads and lone mates per isolate and kind of read.
WITH delivered AS (
    SELECT library_id, sample, 'short' AS kind, read_id, mate, seq, qual FROM short_reads
    UNION ALL SELECT library_id, sample, 'long', read_id, 0, seq, qual FROM long_reads
), different AS (
    SELECT *, count(*) AS copies,
           (regexp_full_match(seq, '[ACGTN]+') AND regexp_full_match(qual, '[!-~]+')
            AND length(seq) = length(qual)) IS TRUE AS good
    FROM delivered GROUP BY ALL
), mated AS (
    SELECT *, count(*) FILTER (good) OVER (PARTITION BY library_id, sample, kind, read_id) AS good_mates,
           EXISTS (SELECT 1 FROM sample_sheets s WHERE s.library_id = d.library_id AND s.sample = d.sample) AS listed
    FROM different d
)
SELECT library_id, sample, kind, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT good) AS malformed_reads, count(*) FILTER (good) AS good_reads,
       sum(if(good, length(seq), 0))::BIGINT AS good_bases,
       CASE kind WHEN 'short' THEN count(*) FILTER (good AND good_mates = 1) END AS lone_mates, listed
FROM mated GROUP BY library_id, sample, kind, listed
