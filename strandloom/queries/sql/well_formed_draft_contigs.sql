-- Each well-formed draft contig, once and in upper case.
SELECT DISTINCT * REPLACE (upper(seq) AS seq) FROM draft_contigs WHERE regexp_full_match(seq, '[ACGTNacgtn]+')
