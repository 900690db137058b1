-- Each problem of each sheet row.
WITH described AS (
    SELECT *, coalesce(sample, '') != '' AND coalesce(library_id, '') != '' AS named,
           CASE assembly_type WHEN 'short' THEN [short_r1_filename, short_r2_filename]
                              WHEN 'long' THEN [long_filename]
                              ELSE [short_r1_filename, short_r2_filename, long_filename] END AS needed
    FROM sample_sheets
), compared AS (
    SELECT *, row_number() OVER isolate > 1 AS again, first_value(needed) OVER isolate AS first_needed
    FROM described WINDOW isolate AS (PARTITION BY assembly_type, library_id, sample ORDER BY row_ord)
), uses AS (
    SELECT row_ord, library_id, sample, unnest(needed) AS filename FROM described WHERE named
), sharing AS (
    SELECT a.row_ord FROM uses a JOIN uses b USING (filename)
    WHERE filename != '' AND (a.library_id != b.library_id OR a.sample != b.sample)
), problems AS (
    SELECT row_ord, unnest([
               CASE WHEN NOT named THEN 'missing_name' END,
               CASE WHEN regexp_matches(sample, '/|^ | $') OR regexp_matches(library_id, '/|^ | $')
                    THEN 'unsafe_name' END,
               CASE WHEN list_count(needed) < len(needed) OR list_contains(needed, '') THEN 'missing_file' END,
               CASE WHEN assembly_type != 'long' AND nullif(short_r1_filename, '') = short_r2_filename
                    THEN 'same_mates' END,
               CASE WHEN named AND again
                    THEN if(needed IS DISTINCT FROM first_needed, 'conflicting_isolate', 'repeated_isolate') END,
               CASE WHEN row_ord IN (SELECT row_ord FROM sharing) THEN 'shared_file' END]) AS problem,
           sheet_path, assembly_type, library_id, sample
    FROM compared
)
SELECT * FROM problems WHERE problem IS NOT NULL
