-- Read files and results that no sheet row claims.
WITH filenames AS (
    SELECT unnest([short_r1_filename, short_r2_filename, long_filename]) AS name FROM sample_sheets
), folders AS (
    SELECT DISTINCT 'results/' || library_id || '/' || assembly_type || '_assembly/' || sample || '/' AS folder
    FROM sample_sheets
)
SELECT path, if(starts_with(path, 'results/'), 'results', 'reads') AS area, size_bytes, modified_at, incomplete
FROM file_listing
ANTI JOIN filenames ON path = 'raw_sequencing_reads/' || name AND NOT starts_with(name, '/')
ANTI JOIN folders ON starts_with(path, folder)
WHERE starts_with(path, 'results/') OR starts_with(path, 'raw_sequencing_reads/')
