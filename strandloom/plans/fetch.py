"""Job that converts archive records into the FASTQ files required by the sample sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strandloom.layout import READS_DIR
from strandloom.operators import downloads
from strandloom.operators.manifest import update_listing
from strandloom.scaling.checkpoints import checkpoint
from strandloom.sources.fastq import fastq_records
from strandloom.sources.folders import Location, list_files
from strandloom.sources.reports import report_records
from strandloom.sources.text import empty_file_records, write_files


def fetch_reads(
    sheets: DataFrame,
    spots: DataFrame,
    project_dir: Location,
    listing: DataFrame | None = None,
    reads_dir: str = READS_DIR,
) -> DataFrame:
    """Write the FASTQ files required by the generated sheets but missing from `reads_dir`; return the reads written.

    `listing` describes existing files in addition to those on disk. Invalid accessions, accessions without records
    and invalid records are reported without failing the job.
    """
    disk_listing = list_files(sheets.sparkSession, project_dir, reads_dir)
    listing = disk_listing if listing is None else update_listing(listing, disk_listing)
    plan = checkpoint(downloads.plan_read_downloads(sheets, listing, reads_dir))
    requested_accessions = downloads.accessions_to_fetch(plan)
    records = checkpoint(downloads.select_requested_spots(spots, requested_accessions))
    valid_records = records.where("is_valid")
    reads = downloads.split_mates(valid_records, reads_dir)
    write_files(
        project_dir,
        fastq_records(reads, col("path"), rank="spot_no"),
        empty_file_records(
            downloads.read_manifest(
                valid_records.select("accession", "kind").distinct(), reads_dir
            ),
            col("path"),
        ),
        report_records(
            "invalid_accessions",
            plan.where("status = 'invalid' AND mate < 2").select("accession", "kind"),
        ),
        report_records(
            "accessions_without_records",
            requested_accessions.join(
                records.select("accession").distinct(), "accession", "left_anti"
            ),
        ),
        report_records(
            "rejected_spots", records.where("NOT is_valid").drop("is_valid")
        ),
    )
    return reads
