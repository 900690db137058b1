"""Jobs that load, curate and validate run metadata and sample sheets."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.layout import SHEETS_DIR
from strandloom.operators import catalog, curation, sheets
from strandloom.plans import curation as jobs
from strandloom.plans import ingest
from strandloom.scaling.checkpoints import checkpoint, new_work_dir
from strandloom.sources.deliveries import open_delivery
from strandloom.sources.tables import read_table, read_tables


def load_runinfo_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load delivered metadata exports into a typed table and report rejected files."""
    delivery = open_delivery(spark, data_dir, inbox_dir)
    return ingest.load_runinfo_exports(delivery, output_dir or new_work_dir(spark))


def load_sample_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load delivered hybrid and short-read sample sheets, regardless of column order."""
    delivery = open_delivery(spark, data_dir, inbox_dir)
    return ingest.load_sample_sheets(delivery, output_dir or new_work_dir(spark))


def best_run_per_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the largest whole-genome run per export, specimen and library layout."""
    return curation.best_run_per_layout(read_table(spark, data_dir, "runinfo"))


def build_sample_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the specimens that can be assembled from each export, with their assembly type and read files."""
    return curation.build_sample_sheets(read_table(spark, data_dir, "runinfo"))


def curate_sample_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the specimens from all exports into the generated sample sheets and write the sheets as CSV."""
    runinfo, existing_rows = read_tables(spark, data_dir, "runinfo", "sample_sheets")
    return jobs.curate_sample_sheets(
        runinfo, f"{output_dir or new_work_dir(spark)}/{SHEETS_DIR}", existing_rows
    )


def stale_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample sheet rows superseded by later exports, which the insert-only merge never updates."""
    runinfo, sheet_rows = read_tables(spark, data_dir, "runinfo", "sample_sheets")
    return curation.stale_sheet_rows(
        sheet_rows, checkpoint(curation.build_sample_sheets(runinfo))
    )


def validate_sample_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation errors per sheet row: missing names or files, duplicates, and files shared by isolates."""
    return sheets.validate_sample_sheets(read_table(spark, data_dir, "sample_sheets"))


def resolve_read_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each isolate's read files and flag where a lookup by sample name alone would return other files."""
    return sheets.resolve_read_paths(read_table(spark, data_dir, "sample_sheets"))


def upsert_run_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert exports into a persisted catalog with one current row per run."""
    return jobs.upsert_run_catalog(
        read_table(spark, data_dir, "runinfo"), output_dir or new_work_dir(spark)
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs added, removed or changed between consecutive exports of a project."""
    return catalog.diff_exports(read_table(spark, data_dir, "runinfo"))


def cross_project_hybrids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hybrid assembly candidates whose short-read and long-read runs never appear in the same export."""
    return curation.cross_project_hybrids(read_table(spark, data_dir, "runinfo"))


def project_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs, specimens, assemblies and bases available in each project."""
    return curation.project_yield_summary(read_table(spark, data_dir, "runinfo"))
