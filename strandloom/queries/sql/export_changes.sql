-- The runs that differ between successive exports of a project.
WITH steps AS (
    SELECT *, lag(export_id) OVER (PARTITION BY export_file ORDER BY export_id) AS previous_export_id
    FROM (SELECT DISTINCT export_file, export_id FROM runinfo) QUALIFY previous_export_id IS NOT NULL
), runs AS (
    SELECT * FROM runinfo WHERE run IS NOT NULL
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY export_file, export_id, run)
), earlier AS (
    SELECT s.*, r.* EXCLUDE (export_file, export_id)
    FROM steps s JOIN runs r ON r.export_file = s.export_file AND r.export_id = s.previous_export_id
), later AS (
    SELECT * FROM steps JOIN runs USING (export_file, export_id)
)
SELECT export_file, export_id, run, previous_export_id,
       CASE WHEN a.row_ord IS NULL THEN 'added' WHEN b.row_ord IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE change_type WHEN 'changed' THEN concat_ws(',',
           if(a.bases IS DISTINCT FROM b.bases, 'bases', NULL),
           if(a.bioproject IS DISTINCT FROM b.bioproject, 'bioproject', NULL),
           if(a.biosample IS DISTINCT FROM b.biosample, 'biosample', NULL),
           if(a.library_layout IS DISTINCT FROM b.library_layout, 'library_layout', NULL),
           if(a.library_source IS DISTINCT FROM b.library_source, 'library_source', NULL),
           if(a.library_strategy IS DISTINCT FROM b.library_strategy, 'library_strategy', NULL),
           if(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
           if(a.sample_name IS DISTINCT FROM b.sample_name, 'sample_name', NULL)) END AS changed_columns
FROM earlier a FULL JOIN later b USING (export_file, export_id, previous_export_id, run)
WHERE changed_columns IS DISTINCT FROM ''
