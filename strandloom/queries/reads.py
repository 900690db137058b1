"""Quality control of short and long reads."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    long_qc,
    overlaps,
    qc_reports,
    readiness,
    reads,
    short_qc,
)
from strandloom.plans import read_qc
from strandloom.scaling.checkpoints import checkpoint, new_work_dir
from strandloom.sources.tables import read_table, read_tables


def audit_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each isolate's duplicate, malformed and unpaired reads."""
    return reads.audit_reads(
        *read_tables(spark, data_dir, "short_reads", "long_reads", "sample_sheets")
    )


def trim_short_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim poly-G tails and adapter read-through from paired reads."""
    return short_qc.to_trimmed_reads(
        short_qc.trim_pairs(_load_read_pairs(spark, data_dir))
    )


def short_read_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim, filter and route paired reads, and write FASTQ files and a report per isolate."""
    return read_qc.short_read_qc(
        read_table(spark, data_dir, "short_reads"), output_dir or new_work_dir(spark)
    )


def qc_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each isolate's short reads before and after QC, and write the summary as JSON."""
    return read_qc.report_short_qc(
        read_table(spark, data_dir, "short_reads"), output_dir or new_work_dir(spark)
    )


def qc_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile per-cycle quality and base composition before and after QC."""
    return qc_reports.qc_cycle_profile(
        short_qc.run_pair_qc(read_table(spark, data_dir, "short_reads"))
    )


def pair_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fragment duplication levels, a measure of library complexity."""
    return qc_reports.pair_duplication_levels(_load_read_pairs(spark, data_dir))


def adapter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequent read-through adapters for each isolate's mates."""
    return qc_reports.adapter_report(
        short_qc.trim_pairs(_load_read_pairs(spark, data_dir))
    )


def long_read_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the best 95% of each isolate's long-read bases, in reads of 1,000 bases or more, and write them."""
    return read_qc.long_read_qc(
        read_table(spark, data_dir, "long_reads"), output_dir or new_work_dir(spark)
    )


def long_read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read count, total bases, N50 and quality of each isolate's long reads before and after QC."""
    return long_qc.long_read_stats(
        long_qc.with_long_read_qc_status(read_table(spark, data_dir, "long_reads"))
    )


def approx_read_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of long-read length in each library."""
    return long_qc.approx_read_length_quantiles(
        read_table(spark, data_dir, "long_reads")
    )


def estimate_genome_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each isolate's genome size and depth from its filtered long reads."""
    passing_reads = long_qc.select_passing_reads(
        read_table(spark, data_dir, "long_reads")
    )
    return long_qc.estimate_genome_size(checkpoint(passing_reads.drop("qual")))


def subsample_long_reads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample and write four subsets of each isolate's filtered long reads for independent draft assemblies."""
    long_reads = read_table(spark, data_dir, "long_reads")
    return read_qc.subsample_long_reads(long_reads, output_dir or new_work_dir(spark))


def long_read_best_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a strongly overlapping read for each filtered long read."""
    return overlaps.find_best_overlaps(
        long_qc.select_passing_reads(read_table(spark, data_dir, "long_reads"))
    )


def hybrid_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each hybrid isolate's reads meet the requirements for assembly."""
    return readiness.hybrid_readiness(
        *read_tables(spark, data_dir, "sample_sheets", "short_reads", "long_reads")
    )


def resume_read_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun only the QC stages whose outputs are missing, incomplete or stale."""
    tables = read_tables(
        spark, data_dir, "sample_sheets", "file_listing", "short_reads", "long_reads"
    )
    return read_qc.resume_read_qc(*tables, output_dir or new_work_dir(spark))


def _load_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return short_qc.pair_mates(read_table(spark, data_dir, "short_reads"))
