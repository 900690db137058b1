-- Size, contiguity and GC of each draft.
WITH contigs AS (
    SELECT *, length(seq) AS bases,
           2 * sum(bases) OVER (draft ORDER BY bases DESC) >= sum(bases) OVER draft AS holds_half
    FROM well_formed_draft_contigs JOIN prepare_drafts USING (library_id, sample, assembler, subset, contig_id)
    WINDOW draft AS (PARTITION BY library_id, sample, assembler, subset)
)
SELECT library_id, sample, assembler, subset, count(*) AS n_contigs, sum(bases)::BIGINT AS total_bases,
       max(bases) AS longest_contig, max(bases) FILTER (holds_half) AS n50,
       count(*) FILTER (circular) AS circular_contigs,
       sum(length(translate(seq, 'ATN', ''))) / total_bases AS gc_rate,
       total_bases / median(total_bases) OVER (PARTITION BY library_id, sample) AS size_ratio
FROM contigs GROUP BY library_id, sample, assembler, subset
