-- The 51-mers that two kept contigs of an isolate share, and the distances that follow.
WITH words AS (
    SELECT library_id, sample, contig_id, unnest([seq[i:i + 50] FOR i IN range(1, length(seq) - 49)]) AS word
    FROM well_formed_draft_contigs JOIN prepare_drafts USING (library_id, sample, contig_id) WHERE kept
), contents AS (
    SELECT *, count(*) OVER (PARTITION BY library_id, sample, contig_id) AS size
    FROM (SELECT DISTINCT * REPLACE (least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS word)
          FROM words WHERE NOT contains(word, 'N'))
)
SELECT library_id, sample, a.contig_id AS contig_a, b.contig_id AS contig_b, count(*) AS shared_kmers,
       1 - count(*) / max(a.size) AS distance, greatest(distance, 1 - count(*) / max(b.size)) AS symmetric_distance
FROM contents a JOIN contents b USING (library_id, sample, word)
WHERE a.contig_id != b.contig_id GROUP BY library_id, sample, contig_a, contig_b
