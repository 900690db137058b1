"""Streaming jobs. Each runs until it has processed all available files of its input table."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.scaling.checkpoints import new_work_dir
from strandloom.sources.tables import read_table, stream_table
from strandloom.streaming.reads import FastqArrivals, LongReadYield, ShortReadQc
from strandloom.streaming.registry import ReadyIsolates, SampleRegistry


def stream_runinfo_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate exports as they arrive and register new specimens."""
    job = SampleRegistry(spark, output_dir or new_work_dir(spark))
    # Process all pending files in one micro-batch, because an export may span several files.
    return job.catch_up(stream_table(spark, data_dir, "runinfo", files_per_batch=None))


def stream_fastq_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each FASTQ file once on arrival and record a summary of its contents in an ingestion log."""
    job = FastqArrivals(spark, output_dir or new_work_dir(spark))
    return job.catch_up(stream_table(spark, data_dir, "inbox_files"))


def stream_ready_isolates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each isolate once all of its read files have arrived."""
    job = ReadyIsolates(
        read_table(spark, data_dir, "sample_sheets"), output_dir or new_work_dir(spark)
    )
    return job.catch_up(stream_table(spark, data_dir, "file_listing"))


def stream_short_read_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair mates as they arrive, run QC on each pair, and maintain running totals per isolate."""
    job = ShortReadQc(spark, output_dir or new_work_dir(spark))
    return job.catch_up(stream_table(spark, data_dir, "short_reads"))


def stream_long_read_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each isolate's hourly long-read yield to detect when there is enough data to assemble."""
    job = LongReadYield(spark, output_dir or new_work_dir(spark))
    return job.catch_up(stream_table(spark, data_dir, "long_reads"))
