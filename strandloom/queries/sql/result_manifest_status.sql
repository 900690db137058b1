-- The result files that each isolate is owed, and the state of each.
WITH artifacts (artifact, ending, only_for) AS (
    VALUES ('r1_clean', 'qc/fastp/<sample>_R1_clean.fastq.gz', NULL),
           ('r2_clean', 'qc/fastp/<sample>_R2_clean.fastq.gz', NULL),
           ('qc_html', 'logs/<sample>_fastp_report.html', NULL),
           ('qc_json', 'logs/<sample>_fastp_report.json', NULL),
           ('assembly', 'assembly/Unicycler/assembly.fasta', 'short'),
           ('long_clean', 'qc/Filtlong/<sample>_long_clean.fastq.gz', 'hybrid'),
           ('consensus', 'assembly/Autocycler/autocycler_out/consensus_assembly.fasta', 'hybrid'),
           ('polished', 'qc/Polypolish/<sample>_polypolish.fasta', 'hybrid'),
           ('metrics', 'stats/autocycler_assembly_metrics.tsv', 'hybrid')
), owed AS (
    SELECT assembly_type, library_id, sample, artifact,
           format('results/{}/{}_assembly/{}/{}', library_id, assembly_type, sample,
                  replace(ending, '<sample>', sample)) AS path
    FROM resolve_read_paths JOIN artifacts ON coalesce(only_for, assembly_type) = assembly_type
)
SELECT owed.*, CASE WHEN f.path IS NULL THEN 'missing' WHEN incomplete THEN 'incomplete'
                    ELSE 'present' END AS status,
       size_bytes, modified_at
FROM owed LEFT JOIN file_listing f ON f.path = owed.path
