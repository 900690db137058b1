"""K-mer analyses of sequencing depth, sample identity and assembly accuracy."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import coverage, kmers, sketches
from strandloom.sources.tables import read_table, read_tables


def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of short-read 21-mer counts for each isolate."""
    return kmers.kmer_spectrum(read_table(spark, data_dir, "short_reads"))


def fit_kmer_coverage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit error and genome peaks to each spectrum to estimate depth, genome size and a k-mer count threshold."""
    return coverage.fit_coverage_model(kmer_spectrum(spark, data_dir))


def kmer_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each isolate's double-stranded graph of solid 31-mers."""
    return kmers.kmer_graph(read_table(spark, data_dir, "short_reads"))


def read_set_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each isolate's short and long reads come from the same organism."""
    return kmers.read_set_concordance(
        *read_tables(spark, data_dir, "short_reads", "long_reads")
    )


def assembly_kmer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assembly's accuracy and completeness from its short reads, without alignment."""
    return kmers.assembly_kmer_accuracy(
        *read_tables(spark, data_dir, "assemblies", "short_reads")
    )


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 21-mers in each isolate's short reads."""
    return sketches.approx_distinct_kmers(read_table(spark, data_dir, "short_reads"))


def overrepresented_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 21-mers that are overrepresented across the cohort, such as adapter sequences."""
    return sketches.overrepresented_kmers(read_table(spark, data_dir, "short_reads"))


def similar_isolates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of isolates with near-identical genomes, which may indicate duplicates or sample mix-ups."""
    return sketches.similar_isolates(read_table(spark, data_dir, "short_reads"))
