-- The read files on the first sheet row of each isolate to assemble.
WITH located AS (
    SELECT *, list_transform(
                  [short_r1_filename, short_r2_filename, CASE assembly_type WHEN 'hybrid' THEN long_filename END],
                  lambda name: if(name[1] = '/', name, 'raw_sequencing_reads/' || name)) AS paths
    FROM sample_sheets WHERE assembly_type IN ('hybrid', 'short')
)
SELECT assembly_type, library_id, sample, row_ord, paths[1] AS r1_path, paths[2] AS r2_path, paths[3] AS long_path,
       count(*) OVER isolate AS n_matches,
       min(row_ord) OVER (PARTITION BY assembly_type, sample) AS name_only_row_ord
FROM located WINDOW isolate AS (PARTITION BY assembly_type, library_id, sample)
QUALIFY row_ord = min(row_ord) OVER isolate AND library_id IS NOT NULL AND sample IS NOT NULL
