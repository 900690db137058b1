-- The read files of the generated sheets, and the state of each.
WITH accessions AS (
    SELECT replace(long_filename, '.fastq.gz', '') AS accession, 0 AS mate
    FROM sample_sheets WHERE NOT hand_written AND assembly_type IN ('hybrid', 'long')
    UNION
    SELECT replace(short_r1_filename, '_1.fastq.gz', ''), unnest([1, 2])
    FROM sample_sheets WHERE NOT hand_written AND assembly_type IN ('hybrid', 'short')
), wanted AS (
    SELECT accession, mate::TINYINT AS mate, if(mate = 0, 'long', 'short') AS kind,
           'raw_sequencing_reads/' || accession || ['', '_1', '_2'][mate + 1] || '.fastq.gz' AS path
    FROM accessions WHERE accession IS NOT NULL
)
SELECT wanted.*, CASE WHEN NOT regexp_full_match(accession, '[A-Z0-9]+') THEN 'invalid'
                      WHEN f.path IS NULL THEN 'missing' WHEN incomplete THEN 'incomplete'
                      ELSE 'present' END AS status
FROM wanted LEFT JOIN file_listing f ON f.path = wanted.path
