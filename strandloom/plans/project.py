"""Jobs that run directly on a project directory of text files, without prepared input tables.

Metadata exports can be anywhere in the project, and sample sheets are in `samples/<type>_assembly/`. FASTQ files are
in `reads_dir` and results go to `results_dir`. Both are relative to the project unless they are absolute paths or URIs.
"""

from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandloom.layout import EXPORT_SUFFIX, READS_DIR, RESULTS_DIR, SHEETS_DIR
from strandloom.plans import assembly, ingest
from strandloom.plans.curation import curate_sample_sheets, read_curated_sheets
from strandloom.plans.fetch import fetch_reads
from strandloom.plans.outcomes import assemble_delivery
from strandloom.scaling.skew import attach, with_row_number
from strandloom.sources.deliveries import FolderDelivery
from strandloom.sources.folders import WORK_DIR, Folder, Location, list_files
from strandloom.sources.tables import read_table


def curate(spark: SparkSession, project_dir: Location) -> DataFrame:
    """Merge the project's metadata exports, oldest first, into its generated sample sheets."""
    project = Folder.at(project_dir)
    runs = ingest.load_runinfo_exports(
        FolderDelivery(spark, project), project / WORK_DIR / "exports"
    )
    export_files = list_files(spark, project).where(col("path").endswith(EXPORT_SUFFIX))
    export_ids = with_row_number(
        export_files, [], ["modified_at", "path"], "export_id"
    ).select("path", "export_id")
    runinfo = attach(runs, export_ids, ["path"]).withColumnRenamed(
        "record_no", "row_ord"
    )
    return curate_sample_sheets(runinfo, project / SHEETS_DIR)


def fetch(
    spark: SparkSession,
    project_dir: Location,
    data_dir: str,
    reads_dir: str = READS_DIR,
) -> DataFrame:
    """Write the read files required by the project's generated sample sheets from the `archive_spots` table."""
    project = Folder.at(project_dir)
    sheets = read_curated_sheets(spark, project / SHEETS_DIR)
    spots = read_table(spark, data_dir, "archive_spots")
    parent_dir, dir_name = split(project.resolve(reads_dir).uri.rstrip("/"))
    return fetch_reads(sheets, spots, parent_dir, reads_dir=dir_name)


def assemble(
    spark: SparkSession,
    project_dir: Location,
    reads_dir: str = READS_DIR,
    results_dir: str = RESULTS_DIR,
    outside_drafts: bool = False,
    bridge: bool = False,
) -> DataFrame:
    """Run both workflows on all of the project's sample sheets and return the outcome for each isolate."""
    project = Folder.at(project_dir)
    drafts = (
        _load_external_drafts(spark, project, results_dir) if outside_drafts else None
    )
    return assemble_delivery(
        FolderDelivery(spark, project), drafts, project, reads_dir, results_dir, bridge
    )


def assemble_short(
    spark: SparkSession,
    project_dir: Location,
    reads_dir: str = READS_DIR,
    results_dir: str = RESULTS_DIR,
    bridge: bool = False,
) -> DataFrame:
    """Run the short-read workflow on the project's short-read sample sheets and return the contigs."""
    project = Folder.at(project_dir)
    sheets, reads = _load_sheets_and_reads(spark, project, "short", reads_dir)
    return assembly.short_assembly(
        sheets, reads.short, project.resolve(results_dir), bridge
    )


def assemble_hybrid(
    spark: SparkSession,
    project_dir: Location,
    reads_dir: str = READS_DIR,
    results_dir: str = RESULTS_DIR,
    outside_drafts: bool = False,
) -> DataFrame:
    """Run the hybrid workflow on the project's hybrid sample sheets and return the polished contigs.

    With `outside_drafts`, the consensus is built from the FASTA files that external assemblers wrote to `results_dir`.
    """
    project = Folder.at(project_dir)
    options = assembly.HybridOptions(with_graph=True, results_name=results_dir)
    drafts = (
        _load_external_drafts(spark, project, results_dir) if outside_drafts else None
    )
    sheets, reads = _load_sheets_and_reads(spark, project, "hybrid", reads_dir)
    return assembly.hybrid_assembly(
        sheets, reads.short, reads.long, drafts, project.resolve(results_dir), options
    )


def _load_external_drafts(
    spark: SparkSession, project: Folder, results_dir: str
) -> DataFrame:
    delivery = FolderDelivery(spark, project.resolve(results_dir))
    return ingest.ingest_draft_fasta(delivery, project / WORK_DIR / "drafts", within="")


def _load_sheets_and_reads(
    spark: SparkSession, project: Folder, kind: str, reads_dir: str
) -> tuple[DataFrame, ingest.LoadedReads]:
    delivery = FolderDelivery(spark, project)
    staging_dir = project / WORK_DIR / kind
    sheets = ingest.load_sample_sheets(delivery, staging_dir).where(
        col("assembly_type") == kind
    )
    return sheets, ingest.load_changed_reads(delivery, staging_dir, sheets, reads_dir)
