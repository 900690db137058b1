"""Column expressions for sequences, quality scores, FASTA headers and CIGAR strings."""
