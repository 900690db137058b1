-- The current row of each run, after all exports.
SELECT run, bioproject, biosample, sample_name, library_layout, bases, release_date,
       min(export_id) OVER history AS first_export_id, export_id AS last_export_id,
       count(DISTINCT export_id) OVER history AS n_exports,
       max(export_id) OVER (PARTITION BY export_file) > export_id AS withdrawn
FROM runinfo WINDOW history AS (PARTITION BY run)
QUALIFY row_number() OVER (history ORDER BY export_id DESC, row_ord DESC) = 1 AND run IS NOT NULL
