-- The edges between each isolate's solid 31-mers.
WITH words AS (
    SELECT library_id, sample, unnest([seq[i:i + k - 1] FOR i IN range(1, length(seq) - k + 2)]) AS word
    FROM (SELECT *, unnest([31, 32]) AS k FROM well_formed_short_reads)
), counts AS (
    SELECT library_id, sample, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer, count(*) AS n
    FROM words WHERE NOT contains(word, 'N') GROUP BY ALL
), edges AS (
    SELECT *, reverse(translate(kmer, 'ACGT', 'TGCA')) AS turned,
           least(kmer[:31], turned[2:]) AS src, least(kmer[2:], turned[:31]) AS dst
    FROM counts WHERE length(kmer) = 32
)
SELECT library_id, sample, src, if(src = kmer[:31], '+', '-') AS src_strand,
       dst, if(dst = kmer[2:], '+', '-') AS dst_strand, n AS edge_count, src_count, dst_count
FROM edges
JOIN counts a (library_id, sample, src, src_count) USING (library_id, sample, src)
JOIN counts b (library_id, sample, dst, dst_count) USING (library_id, sample, dst)
WHERE src_count >= 3 AND dst_count >= 3
