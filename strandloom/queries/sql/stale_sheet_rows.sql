-- Merged sheet rows with each reason for which they are out of date.
WITH latest AS (
    SELECT * FROM build_sample_sheets
    QUALIFY export_id = max(export_id) OVER (PARTITION BY assembly_type, biosample)
), reasons AS (
    SELECT assembly_type, biosample, unnest([
               CASE WHEN assembly_type != 'hybrid' AND biosample IN (
                        SELECT biosample FROM curate_sample_sheets WHERE assembly_type = 'hybrid')
                    THEN 'has_hybrid' END,
               CASE WHEN l.export_id IS NOT NULL AND [m.short_r1_filename, m.short_r2_filename, m.long_filename]
                        IS DISTINCT FROM [l.short_r1_filename, l.short_r2_filename, l.long_filename]
                    THEN 'other_files' END,
               CASE WHEN l.export_id IS NOT NULL
                        AND [m.sample, m.library_id] IS DISTINCT FROM [l.sample, l.library_id]
                    THEN 'other_names' END]) AS reason,
           m.library_id, m.sample, l.export_id AS latest_export_id
    FROM curate_sample_sheets m LEFT JOIN latest l USING (assembly_type, biosample)
)
SELECT * FROM reasons WHERE reason IS NOT NULL
