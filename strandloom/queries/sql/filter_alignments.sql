-- Whether the mate of each placement bears it out.
WITH fitting AS (
    SELECT DISTINCT library_id, sample, mate, line_no, true AS fits
    FROM mate_placement_pairs JOIN insert_size_stats USING (library_id, sample, orientation)
    WHERE size BETWEEN low_insert AND high_insert
)
SELECT library_id, sample, mate, line_no, read_id, contig_id, start_pos,
       CASE WHEN count(*) OVER (PARTITION BY library_id, sample, read_id, mate) = 1 THEN 'only_placement'
            WHEN count(DISTINCT mate) OVER (PARTITION BY library_id, sample, read_id) = 1 THEN 'mate_unplaced'
            WHEN fits THEN 'paired' ELSE 'no_fit' END AS reason,
       reason != 'no_fit' AS kept
FROM decode_sam_records LEFT JOIN fitting USING (library_id, sample, mate, line_no)
