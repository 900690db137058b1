-- Each placement with every placement of its mate on the same contig.
SELECT library_id, sample, read_id, a.mate, a.line_no,
       greatest(a.end_pos, b.end_pos) - least(a.start_pos, b.start_pos) AS size,
       CASE WHEN a.strand = b.strand THEN 'tandem'
            WHEN a.strand = '+' AND a.start_pos < b.end_pos OR b.strand = '+' AND b.start_pos < a.end_pos THEN 'fr'
            ELSE 'rf' END AS orientation
FROM decode_sam_records a JOIN decode_sam_records b USING (library_id, sample, read_id, contig_id)
WHERE a.mate != b.mate
