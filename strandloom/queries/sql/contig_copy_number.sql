-- The depth of each contig, and its ratio to the depth of the isolate's longest.
WITH depths AS (
    SELECT library_id, sample, contig_id, length(seq) AS contig_length, count(n_places) AS n_placements,
           count(*) FILTER (n_places = 1) AS unique_placements,
           coalesce(sum((end_pos - start_pos) / n_places), 0) / contig_length AS mean_depth
    FROM well_formed_assemblies SEMI JOIN sam_records USING (library_id, sample)
    LEFT JOIN counted_placements USING (library_id, sample, contig_id)
    GROUP BY library_id, sample, contig_id, contig_length
)
SELECT *, mean_depth / nullif(first_value(mean_depth) OVER by_length, 0) AS copy_number
FROM depths WINDOW by_length AS (PARTITION BY library_id, sample ORDER BY contig_length DESC, contig_id)
