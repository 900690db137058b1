-- How often each canonical 21-mer occurs in each isolate's long reads.
SELECT library_id, sample, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer, count(*) AS n
FROM (SELECT library_id, sample, unnest([seq[i:i + 20] FOR i IN range(1, length(seq) - 19)]) AS word
      FROM well_formed_long_reads)
WHERE NOT contains(word, 'N') GROUP BY ALL
