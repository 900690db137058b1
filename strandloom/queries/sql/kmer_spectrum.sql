-- Each isolate's histogram of short-read 21-mer counts.
SELECT library_id, sample, n AS multiplicity, count(*) AS n_kmers FROM short_read_kmer_counts GROUP BY ALL
