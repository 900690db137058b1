-- How well each assembly's 21-mers agree with the solid ones of its short reads.
WITH isolates AS (
    SELECT library_id, sample FROM well_formed_assemblies
    INTERSECT SELECT library_id, sample FROM well_formed_short_reads
), assembled AS (
    SELECT library_id, sample, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer, count(*) AS places
    FROM (SELECT library_id, sample, unnest([seq[i:i + 20] FOR i IN range(1, length(seq) - 19)]) AS word
          FROM well_formed_assemblies)
    WHERE NOT contains(word, 'N') GROUP BY ALL
), compared AS (
    SELECT library_id, sample, places, (n >= 3) IS TRUE AS solid
    FROM assembled FULL JOIN short_read_kmer_counts USING (library_id, sample, kmer)
)
SELECT library_id, sample, coalesce(sum(places), 0)::BIGINT AS assembly_kmers,
       coalesce(sum(places) FILTER (NOT solid), 0)::BIGINT AS unsupported_kmers,
       count(*) FILTER (solid) AS solid_kmers,
       1 - pow(1 - unsupported_kmers / nullif(assembly_kmers, 0), 1 / 21) AS error_rate,
       count(places) FILTER (solid) / nullif(solid_kmers, 0) AS completeness
FROM isolates LEFT JOIN compared USING (library_id, sample) GROUP BY library_id, sample
