-- The placements that count in a pileup, and how many of them each one's read has.
SELECT library_id, sample, contig_id, p.start_pos, p.end_pos,
       count(*) OVER (PARTITION BY library_id, sample, p.read_id, mate) AS n_places
FROM decode_sam_records p
JOIN filter_alignments USING (library_id, sample, contig_id, mate, line_no)
JOIN well_formed_assemblies c USING (library_id, sample, contig_id)
WHERE kept AND usable AND end_pos <= length(c.seq)
