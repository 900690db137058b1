-- The solid 21-mers and the depth of each isolate's kept long reads.
WITH kept AS (
    SELECT * FROM scored_long_reads WHERE status = 'kept'
), solid AS (
    SELECT library_id, sample, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
    FROM (SELECT library_id, sample, unnest([seq[i:i + 20] FOR i IN range(1, length(seq) - 19)]) AS word FROM kept)
    WHERE NOT contains(word, 'N') GROUP BY ALL HAVING count(*) >= 3
), totals AS (
    SELECT library_id, sample, count(*) AS read_count, sum(read_length)::BIGINT AS read_bases FROM kept GROUP BY ALL
)
SELECT library_id, sample, count(kmer) AS genome_size, read_count, read_bases,
       read_bases / nullif(count(kmer), 0) AS depth
FROM totals LEFT JOIN solid USING (library_id, sample) GROUP BY library_id, sample, read_count, read_bases
