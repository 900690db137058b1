-- Specimens with runs of both layouts, but never in one export.
WITH winners AS (
    SELECT * FROM best_run_per_layout WHERE run IS NOT NULL AND library_layout IN ('PAIRED', 'SINGLE')
), best AS (
    SELECT * FROM winners
    QUALIFY row_number() OVER (PARTITION BY biosample, library_layout ORDER BY bases DESC NULLS LAST, row_ord) = 1
)
SELECT biosample, s.run AS short_run, s.bioproject AS short_bioproject, s.bases AS short_bases,
       l.run AS long_run, l.bioproject AS long_bioproject, l.bases AS long_bases
FROM best s JOIN best l USING (biosample)
WHERE s.library_layout = 'PAIRED' AND l.library_layout = 'SINGLE'
  AND biosample NOT IN (SELECT biosample FROM winners GROUP BY biosample, export_id HAVING count(*) = 2)
