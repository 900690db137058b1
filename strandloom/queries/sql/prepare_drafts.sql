-- Tags, depth verdict and weights of each draft contig.
WITH tagged AS (
    SELECT *, regexp_extract(header, '(?:^|[ \t])depth=([^ \t]*)', 1) AS depth_tag,
           CASE WHEN regexp_full_match(depth_tag, '[0-9]+(\.[0-9]+)?') THEN depth_tag END AS stated,
           (assembler = 'plassembler' AND contains(header, 'circular=True')) IS TRUE AS plasmid,
           assembler IN ('canu', 'flye') AS trusted
    FROM well_formed_draft_contigs
)
SELECT library_id, sample, contig_id, assembler, subset, stated::DOUBLE AS depth,
       (lower(regexp_extract(header, '(?:^|[ \t])circular=([^ \t]*)', 1)) = 'true') IS TRUE AS circular,
       (10 * stated::DECIMAL(36, 22) < max(stated::DECIMAL(36, 22)) OVER draft) IS NOT TRUE AS kept,
       if(plasmid, 3, 1) AS cluster_weight, if(trusted, 2, 1) AS consensus_weight,
       CASE WHEN plasmid AND NOT contains(header, ' Autocycler_cluster_weight=3')
            THEN regexp_replace(header, 'circular=True', '\0 Autocycler_cluster_weight=3')
            WHEN trusted AND NOT contains(header, ' Autocycler_consensus_weight=2')
            THEN header || ' Autocycler_consensus_weight=2' ELSE header END AS tagged_header
FROM tagged WINDOW draft AS (PARTITION BY library_id, sample, assembler, subset)
