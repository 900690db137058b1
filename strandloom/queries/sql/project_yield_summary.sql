-- The yield of each project's latest export, and of all of them together.
WITH latest AS (
    SELECT * FROM runinfo QUALIFY export_id = max(export_id) OVER (PARTITION BY export_file)
), winners AS (
    SELECT * FROM latest WHERE library_strategy = 'WGS' AND library_source = 'GENOMIC' AND biosample IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY export_file, biosample, library_layout ORDER BY bases DESC NULLS LAST, row_ord) = 1
), specimens AS (
    SELECT min(row_ord) AS row_ord, string_agg(library_layout[1], '' ORDER BY library_layout) AS layouts,
           sum(bases) AS selected
    FROM winners WHERE run IS NOT NULL AND library_layout IN ('PAIRED', 'SINGLE') GROUP BY export_file, biosample
)
SELECT export_file IS NULL AS is_total, export_file, count(*) AS n_rows, count(DISTINCT run) AS n_runs,
       count(DISTINCT biosample) AS n_biosamples, count(*) FILTER (layouts = 'PS') AS hybrid_samples,
       count(*) FILTER (layouts = 'S') AS long_samples, count(*) FILTER (layouts = 'P') AS short_samples,
       coalesce(sum(selected), 0)::BIGINT AS selected_bases
FROM latest LEFT JOIN specimens USING (row_ord) GROUP BY ROLLUP (export_file)
