-- The reads of every accession that lacks a file.
WITH due AS (
    SELECT * FROM plan_read_downloads
    QUALIFY bool_or(status IN ('missing', 'incomplete')) OVER (PARTITION BY accession, kind)
), pieces AS (
    SELECT DISTINCT *, if(mate = 2, len1 + 1, 1) AS first_base, if(mate = 1, len1, length(seq)) AS last_base
    FROM due JOIN archive_spots ON run = accession
    WHERE regexp_full_match(seq, '[ACGTN]+') AND regexp_full_match(qual, '[!-~]+') AND length(seq) = length(qual)
      AND (kind = 'long' OR len1 BETWEEN 0 AND length(seq))
)
SELECT path, spot_no, accession, mate, run || '.' || spot_no AS read_id,
       seq[first_base:last_base] AS seq, qual[first_base:last_base] AS qual
FROM pieces WHERE first_base <= last_base
