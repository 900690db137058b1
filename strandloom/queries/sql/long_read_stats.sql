-- Each isolate's long reads in figures, before and after QC.
WITH staged AS (
    SELECT *, unnest(['before', 'after']) AS stage FROM scored_long_reads
), counted AS (
    SELECT *, CASE WHEN stage = 'before' OR status = 'kept' THEN read_length END AS bases,
           2 * sum(bases) OVER (same ORDER BY read_length DESC) >= sum(bases) OVER same AS holds_half
    FROM staged WINDOW same AS (PARTITION BY library_id, sample, stage)
)
SELECT library_id, sample, stage, count(bases) AS read_count, coalesce(sum(bases), 0)::BIGINT AS read_bases,
       max(bases) FILTER (holds_half) AS read_n50, max(bases) AS longest_read,
       sum(quality) FILTER (bases IS NOT NULL) / sum(bases) AS mean_quality
FROM counted GROUP BY ALL
