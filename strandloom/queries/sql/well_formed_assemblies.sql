-- Each well-formed contig of the assemblies, once and in upper case.
SELECT DISTINCT * REPLACE (upper(seq) AS seq) FROM assemblies WHERE regexp_full_match(seq, '[ACGTNacgtn]+')
