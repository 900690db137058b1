"""Models trained on the cohort, each with a holdout set for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import learning
from strandloom.operators.consensus import ConsensusPipeline
from strandloom.operators.placements import decode_sam_records
from strandloom.operators.reads import distinct_contigs
from strandloom.sources.tables import read_table, read_tables


def learn_long_read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict which SINGLE runs contain long reads; the sample sheets assume that all do."""
    return learning.learn_long_read_runs(read_table(spark, data_dir, "runinfo"))


def learn_base_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the empirical error rate for each reported base quality."""
    records, contigs = read_tables(spark, data_dir, "sam_records", "assemblies")
    return learning.learn_base_error_rates(
        decode_sam_records(records), distinct_contigs(contigs)
    )


def learn_spurious_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict, from a single draft, which of its contigs will be rejected by clustering."""
    return learning.learn_spurious_contigs(
        ConsensusPipeline(read_table(spark, data_dir, "draft_contigs"))
    )
