"""Ingestion jobs that load delivered text files into tables and report rejected files and records.

Each run commits a new batch of its tables to `<output_dir>/<table>`, readable with `BatchLog.latest`.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract

from strandloom import layout
from strandloom.functions.sequences import is_well_formed_contig, ascii_upper
from strandloom.operators.curation import FILENAME_COLUMNS
from strandloom.operators.drafts import with_header_tags
from strandloom.operators.sheets import read_path
from strandloom.plans.stages import Stage, StageOutput, Workflow
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.concurrency import run_concurrently
from strandloom.scaling.skew import attach
from strandloom.schemas import (
    CONTIG_KEY,
    DRAFT_KEY,
    ISOLATE_KEY,
    LONG_READ_KEY,
    SHORT_READ_KEY,
)
from strandloom.sources import fasta, fastq
from strandloom.sources.batches import BatchLog
from strandloom.sources.delimited import Parsed
from strandloom.sources.deliveries import Delivery
from strandloom.sources.folders import Folder, Location
from strandloom.sources.reports import report_records
from strandloom.sources.sheets import parse_exports, parse_sheets
from strandloom.sources.text import write_files

_EXPORT_PATH_PATTERN = rf"{re.escape(layout.EXPORT_SUFFIX)}\z"
_SHEET_PATH_PATTERN = (
    rf"\A{layout.SHEETS_DIR}/({'|'.join(layout.WORKFLOWS)})_assembly/[^/]*\.csv\z"
)
_DRAFT_PATH_PATTERN = (
    rf"{layout.isolate_dir_template('hybrid')}{layout.ARTIFACTS['draft']}\z".replace(
        ".", r"\."
    )
).format(
    library_id="([^/]+)", sample="([^/]+)", assembler="([^/]+)", subset="([0-9]{2})"
)


class LoadedReads(NamedTuple):
    """The `short` and `long` reads, and the `files` listed in the sample sheets (`version` is null if missing)."""

    short: DataFrame
    long: DataFrame
    files: DataFrame


def load_runinfo_exports(delivery: Delivery, output_dir: Location) -> DataFrame:
    """Load all metadata exports into the `runs` table and report rejected files."""
    runs, rejected = parse_exports(delivery.matching(_EXPORT_PATH_PATTERN))
    return _store(
        output_dir, "runs", runs, report_records("rejected_exports", rejected)
    )


def load_sample_sheets(delivery: Delivery, output_dir: Location) -> DataFrame:
    """Load all hybrid and short-read sample sheets and report files with missing columns."""
    sheets, rejected = _parse_delivered_sheets(delivery)
    write_files(output_dir, report_records("rejected_sheets", rejected))
    return sheets


def ingest_fastq_files(delivery: Delivery, output_dir: Location) -> DataFrame:
    """Load the FASTQ files from each isolate's first sample sheet row into the `reads` table.

    Partitions are sorted by isolate. Invalid records and missing or empty files are reported.
    """
    read_files = checkpoint(
        _resolve_read_files(_parse_delivered_sheets(delivery).rows, layout.READS_DIR)
    )
    records = checkpoint(
        fastq.parse_fastq(delivery.named(read_files, fastq.LINES_PER_RECORD))
    )
    reads = attach(records.where("is_valid"), read_files, ["path"])
    return _store(
        output_dir,
        "reads",
        reads.select(
            *ISOLATE_KEY, "mate", "record_no", "path", "read_id", "seq", "qual"
        ).sortWithinPartitions(*ISOLATE_KEY),
        report_records("invalid_fastq_records", fastq.invalid_records(records)),
        report_records(
            "absent_or_empty_read_files",
            read_files.join(records.select("path").distinct(), "path", "left_anti"),
        ),
    )


def load_changed_reads(
    delivery: Delivery, output_dir: Location, sheets: DataFrame, reads_dir: str
) -> LoadedReads:
    """Incrementally load the reads from each isolate's first sample sheet row.

    Only isolates whose files are new or have changed since the last run are read. Records are deduplicated by read
    ID within each file, keeping the first. Invalid records and missing files are reported.
    """

    def load_reads(output: StageOutput, changed_files: DataFrame) -> None:
        parsed = fastq.parse_fastq(
            delivery.named(changed_files, fastq.LINES_PER_RECORD)
        )
        records = checkpoint(attach(parsed, changed_files, ["path"]))
        deduped = (
            records.where("is_valid")
            .groupBy(*SHORT_READ_KEY)
            .agg(expr("min_by((seq, qual), record_no) AS read"))
        )
        output.store("reads", deduped.select(*SHORT_READ_KEY, "read.*"))
        output.store("invalid", records.where("NOT is_valid"))

    read_files = checkpoint(_resolve_read_files(sheets, reads_dir))
    file_versions = checkpoint(
        read_files.join(delivery.versions(read_files), "path", "left")
    )
    with Workflow(sheets.sparkSession, output_dir) as workflow:
        tables = workflow.run(
            Stage("reads", load_reads, ["reads", "invalid"]), file_versions
        )
    write_files(
        output_dir,
        report_records(
            "invalid_fastq_records", fastq.invalid_records(tables["invalid"]).distinct()
        ),
        report_records(
            "absent_read_files", file_versions.where("version IS NULL").drop("version")
        ),
    )
    reads = tables["reads"]
    return LoadedReads(
        reads.where("mate > 0"),
        reads.where("mate = 0").select(*LONG_READ_KEY, "seq", "qual"),
        file_versions,
    )


def ingest_draft_fasta(
    delivery: Delivery, output_dir: Location, within: str = f"{layout.RESULTS_DIR}/"
) -> DataFrame:
    """Load drafts from external assemblers into the `contigs` table and write a normalized copy of each draft.

    `within` is the path prefix of the results in the delivery.
    """
    path_pattern = rf"\A{re.escape(within)}{_DRAFT_PATH_PATTERN}"
    key_columns = {
        name: regexp_extract("path", path_pattern, group)
        for group, name in enumerate(DRAFT_KEY, 1)
    }
    records = checkpoint(
        fasta.parse_fasta(
            delivery.matching(path_pattern, whole=True).withColumns(key_columns)
        )
    )
    contigs = (
        records.where(is_well_formed_contig())
        .withColumn(
            "contig_id", layout.render_template("{assembler}_{subset}_{record_no}")
        )
        .select(
            *CONTIG_KEY,
            "assembler",
            "subset",
            "header",
            ascii_upper("seq").alias("seq"),
        )
        .selectExpr("*", "bigint(octet_length(seq)) AS contig_length")
        .transform(with_header_tags)
    )
    normalized = fasta.named_fasta_records(
        contigs, layout.artifact_path("draft"), "header"
    )
    malformed = records.where(~is_well_formed_contig()).select(
        "path", "record_no", "header", "seq"
    )
    return _store(
        output_dir,
        "contigs",
        contigs,
        normalized,
        report_records("malformed_fasta_records", malformed),
    )


def _resolve_read_files(sheets: DataFrame, reads_dir: str) -> DataFrame:
    """Return the `path` of each `mate` listed in an isolate's first sample sheet row. Long reads are mate 0."""
    return (
        sheets.dropna(subset=ISOLATE_KEY)
        .groupBy(*ISOLATE_KEY)
        .agg(
            expr(
                f"min_by(array({', '.join(FILENAME_COLUMNS)}), (path, record_no)) AS filenames"
            )
        )
        .selectExpr(
            *ISOLATE_KEY,
            "explode(map_from_arrays(array(1Y, 2Y, 0Y), filenames)) AS (mate, filename)",
        )
        .select(*ISOLATE_KEY, "mate", read_path("filename", reads_dir).alias("path"))
        .dropna()
    )


def _parse_delivered_sheets(delivery: Delivery) -> Parsed:
    sheets, rejected = parse_sheets(delivery.matching(_SHEET_PATH_PATTERN))
    long_filename = expr("if(assembly_type = 'hybrid', long_filename, NULL)")
    return Parsed(
        sheets.drop("biosample", "bioproject").withColumn(
            "long_filename", long_filename
        ),
        rejected,
    )


def _store(
    output_dir: Location, table_name: str, df: DataFrame, *file_records: DataFrame
) -> DataFrame:
    batch_log = BatchLog(df.sparkSession, Folder.at(output_dir) / table_name)
    tables, _ = run_concurrently(
        df.sparkSession,
        lambda: batch_log.append({table_name: df}),
        lambda: write_files(output_dir, *file_records),
    )
    return tables[table_name]
