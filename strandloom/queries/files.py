"""Jobs that reconcile expected read and result files with those on disk, and ingest delivered files."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import downloads, manifest
from strandloom.plans import fetch, ingest
from strandloom.scaling.checkpoints import new_work_dir
from strandloom.sources.deliveries import open_delivery
from strandloom.sources.tables import read_tables


def plan_read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the read files required by the generated sample sheets and flag those not yet downloaded."""
    return downloads.plan_read_downloads(
        *read_tables(spark, data_dir, "sample_sheets", "file_listing")
    )


def fetch_reads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the missing read files as gzipped FASTQ from the archive's records."""
    sheets, spots, listing = read_tables(
        spark, data_dir, "sample_sheets", "archive_spots", "file_listing"
    )
    return fetch.fetch_reads(sheets, spots, output_dir or new_work_dir(spark), listing)


def result_manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected workflow result file exists."""
    return manifest.result_manifest_status(
        *read_tables(spark, data_dir, "sample_sheets", "file_listing")
    )


def pending_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stage of each isolate is complete, runnable or waiting for read files."""
    return manifest.pending_stages(
        *read_tables(spark, data_dir, "sample_sheets", "file_listing")
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read and result files that have no matching sample sheet row."""
    return manifest.orphan_files(
        *read_tables(spark, data_dir, "sample_sheets", "file_listing")
    )


def draft_grid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the 40 drafts expected for each hybrid isolate have been delivered."""
    return manifest.draft_grid_status(
        *read_tables(spark, data_dir, "sample_sheets", "draft_contigs")
    )


def ingest_fastq_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load the FASTQ files listed in the delivered sample sheets into a single reads table."""
    delivery = open_delivery(spark, data_dir, inbox_dir)
    return ingest.ingest_fastq_files(delivery, output_dir or new_work_dir(spark))


def ingest_draft_fasta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load the delivered draft assemblies into a single contigs table."""
    delivery = open_delivery(spark, data_dir, inbox_dir)
    return ingest.ingest_draft_fasta(delivery, output_dir or new_work_dir(spark))
