-- The 40 drafts owed for each hybrid isolate, and what has been delivered.
WITH grid AS (
    SELECT *, unnest(['01', '02', '03', '04']) AS subset
    FROM (SELECT library_id, sample, unnest(['raven', 'myloasm', 'miniasm', 'flye', 'metamdbg', 'necat',
                                             'nextdenovo', 'plassembler', 'canu', 'ilesta']) AS assembler
          FROM resolve_read_paths WHERE assembly_type = 'hybrid')
), contigs AS (
    SELECT DISTINCT *, CASE WHEN regexp_full_match(seq, '[ACGTNacgtn]+') THEN length(seq) END AS bases
    FROM draft_contigs
)
SELECT library_id, sample, assembler, subset, 'sample_' || subset || '.fastq' AS reads_file,
       assembler || '_' || subset AS out_prefix, count(bases) AS n_contigs,
       coalesce(sum(bases), 0)::BIGINT AS total_bases,
       CASE WHEN count(bases) > 0 THEN 'delivered' WHEN count(contig_id) > 0 THEN 'malformed'
            ELSE 'missing' END AS status
FROM grid LEFT JOIN contigs USING (library_id, sample, assembler, subset)
GROUP BY library_id, sample, assembler, subset
