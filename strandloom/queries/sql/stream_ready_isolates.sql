-- The isolates whose read files have all landed.
WITH needs AS (
    SELECT DISTINCT * FROM (
        SELECT assembly_type, library_id, sample,
               unnest([r1_path, r2_path, long_path][:if(assembly_type = 'hybrid', 3, 2)]) AS path
        FROM resolve_read_paths)
)
SELECT assembly_type, library_id, sample, max(modified_at) AS ready_at, sum(size_bytes)::BIGINT AS input_bytes
FROM needs LEFT JOIN file_listing f ON f.path = needs.path AND incomplete IS NOT TRUE
GROUP BY ALL HAVING count(f.path) = count(*)
