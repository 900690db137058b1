-- The maximal runs of positions that fewer than five placements span.
WITH positions AS (
    SELECT library_id, sample, contig_id, unnest(range(length(seq))) AS pos, 0 AS n
    FROM well_formed_assemblies SEMI JOIN sam_records USING (library_id, sample)
    UNION ALL SELECT library_id, sample, contig_id, unnest(range(start_pos, end_pos)), 1 FROM counted_placements
), thin AS (
    SELECT library_id, sample, contig_id, pos, sum(n)::BIGINT AS coverage,
           pos - row_number() OVER (PARTITION BY library_id, sample, contig_id ORDER BY pos) AS run
    FROM positions GROUP BY library_id, sample, contig_id, pos HAVING coverage < 5
)
SELECT library_id, sample, contig_id, min(pos) AS start_pos, max(pos) + 1 AS end_pos,
       min(coverage) AS min_coverage, avg(coverage) AS mean_coverage
FROM thin GROUP BY library_id, sample, contig_id, run
