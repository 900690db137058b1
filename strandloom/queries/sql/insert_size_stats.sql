-- The commonest orientation of each isolate's uniquely placed pairs, and its insert sizes.
WITH twice AS (
    SELECT library_id, sample, read_id FROM decode_sam_records GROUP BY ALL HAVING count(*) = 2
), oriented AS (
    SELECT library_id, sample, orientation, count(*) AS n, list(size ORDER BY size) AS sizes
    FROM mate_placement_pairs JOIN twice USING (library_id, sample, read_id) WHERE mate = 1 GROUP BY ALL
)
SELECT library_id, sample, sum(n) OVER isolate::BIGINT AS unique_pairs, orientation, n AS oriented_pairs,
       sizes[(n + 999) // 1000] AS low_insert, sizes[(n + 1) // 2] AS middle_insert,
       sizes[(999 * n + 999) // 1000] AS high_insert
FROM oriented WINDOW isolate AS (PARTITION BY library_id, sample)
QUALIFY row_number() OVER (isolate ORDER BY n DESC, orientation) = 1
