-- How many fragments of each isolate were read how often.
WITH fragments AS (
    SELECT library_id, sample, count(*) AS copies
    FROM well_formed_short_reads a JOIN well_formed_short_reads b USING (library_id, sample, read_id)
    WHERE a.mate = 1 AND b.mate = 2 GROUP BY library_id, sample, a.seq, b.seq
)
SELECT library_id, sample, copies, count(*) AS n_fragments, copies * count(*) AS n_pairs,
       n_pairs / sum(n_pairs) OVER (PARTITION BY library_id, sample) AS pair_share
FROM fragments GROUP BY library_id, sample, copies
