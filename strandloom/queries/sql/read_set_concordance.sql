-- How far the solid 21-mers of an isolate's short and long reads agree.
WITH isolates AS (
    SELECT library_id, sample FROM well_formed_short_reads
    INTERSECT SELECT library_id, sample FROM well_formed_long_reads
), solid AS (
    SELECT library_id, sample, s.n >= 3 AS in_short, l.n >= 3 AS in_long
    FROM short_read_kmer_counts s FULL JOIN long_read_kmer_counts l USING (library_id, sample, kmer)
)
SELECT library_id, sample, count(*) FILTER (in_short) AS short_kmers, count(*) FILTER (in_long) AS long_kmers,
       count(*) FILTER (in_short AND in_long) AS shared_kmers,
       shared_kmers / nullif(least(short_kmers, long_kmers), 0) AS containment,
       CASE WHEN containment >= 0.5 THEN 'match' WHEN containment < 0.5 THEN 'mismatch'
            ELSE 'unknown' END AS verdict
FROM isolates LEFT JOIN solid USING (library_id, sample) GROUP BY library_id, sample
