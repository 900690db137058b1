-- The sheet rows of each export, curated alone.
WITH named AS (
    SELECT *, regexp_replace(sample_name, '[-.\t-\r\x{85}\p{Z}]', '_', 'g') AS sample,
           strftime(release_date, '%Y%m%d') || '-' || bioproject AS library_id
    FROM best_run_per_layout
), specimens AS (
    SELECT export_id, biosample,
           any_value(bioproject ORDER BY library_layout) AS bioproject,
           any_value(sample ORDER BY library_layout) AS sample,
           any_value(library_id ORDER BY library_layout) AS library_id,
           max(run) FILTER (library_layout = 'PAIRED') || '_1.fastq.gz' AS short_r1_filename,
           max(run) FILTER (library_layout = 'PAIRED') || '_2.fastq.gz' AS short_r2_filename,
           max(run) FILTER (library_layout = 'SINGLE') || '.fastq.gz' AS long_filename
    FROM named GROUP BY export_id, biosample
)
SELECT *, CASE WHEN long_filename IS NULL THEN 'short' WHEN short_r1_filename IS NULL THEN 'long'
               ELSE 'hybrid' END AS assembly_type
FROM specimens WHERE coalesce(short_r1_filename, long_filename) IS NOT NULL
