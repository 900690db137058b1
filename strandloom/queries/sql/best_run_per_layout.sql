-- The largest whole-genome run of each export, specimen and layout.
SELECT export_id, biosample, library_layout, row_ord, run, bases, bioproject, sample_name, release_date,
       count(*) OVER candidates - 1 AS discarded_rows,
       (coalesce(sum(bases) OVER candidates, 0) - coalesce(bases, 0))::BIGINT AS discarded_bases
FROM runinfo
WHERE library_strategy = 'WGS' AND library_source = 'GENOMIC'
  AND biosample IS NOT NULL AND library_layout IS NOT NULL
WINDOW candidates AS (PARTITION BY export_id, biosample, library_layout)
QUALIFY row_number() OVER (candidates ORDER BY bases DESC NULLS LAST, row_ord) = 1
