"""Reference implementation of the short-read and hybrid workflows, run end to end on the inbox files."""

from pathlib import Path

from strandloom.schemas import TABLE_SCHEMAS
from tests.brute_force import files, graphs, polishing, reads
from tests.cohort import write_table
from tests.support import Row, Tables, group_rows

FINAL_ARTIFACTS = {"short": "assembly", "hybrid": "polished"}


def _inbox_to_tables(inbox):
    """Load the inbox's sample sheets, reads and draft contigs into the workflows' input tables."""
    records_by_read = group_rows(
        files.ingest_fastq_files(inbox), "isolate", "mate", "read_id"
    ).values()
    deduplicated_reads = [
        min(records, key=lambda record: record.record_no) for records in records_by_read
    ]
    rows_by_table = {
        "sample_sheets": [
            Row(row, row_ord=row_ord)
            for row_ord, row in enumerate(files.load_sample_sheets(inbox))
        ],
        "short_reads": [read for read in deduplicated_reads if read.mate],
        "long_reads": [read for read in deduplicated_reads if not read.mate],
        "draft_contigs": files.ingest_draft_fasta(inbox),
        "file_listing": [],
    }
    folder = Path(inbox.folder, "loaded")
    folder.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        columns = [column.split()[0] for column in TABLE_SCHEMAS[name].split(",")]
        write_table(
            folder / f"{name}.parquet", name, (map(row.get, columns) for row in rows)
        )
    return Tables(folder)


def assemble_project_folder(inbox):
    tables = _inbox_to_tables(inbox)
    existing_paths = {file.path for file in inbox.inbox_files}
    results = {
        "short": graphs.short_assembly(tables),
        "hybrid": polishing.hybrid_assembly(tables),
    }
    sheets = group_rows(files.load_sample_sheets(inbox), "isolate")
    paths = {
        (row.assembly_type, row.isolate, row.artifact): row.path
        for row in tables.result_manifest_status
    }
    for kind, result in results.items():
        for isolate, rows in group_rows(result, "isolate").items():
            first = min(sheets[isolate], key=lambda row: (row.path, row.record_no))
            required = [
                first.short_r1_filename,
                first.short_r2_filename,
                first.long_filename,
            ][: 2 + (kind == "hybrid")]
            lengths = [
                row.get("consensus_length", row.get("contig_length"))
                for row in rows
                if row.contig_no
            ]
            metrics = {
                "clean_pairs": len(reads.clean_reads(tables)[isolate]) // 2,
                "kept_long_reads": (
                    len(reads.kept_reads(tables)[isolate]) if kind == "hybrid" else None
                ),
                "n_contigs": len(lengths),
                "assembly_bases": sum(lengths),
                "assembly_path": (
                    paths[kind, isolate, FINAL_ARTIFACTS[kind]] if lengths else None
                ),
            }
            if all(
                name and str(Path("raw_sequencing_reads", name)) in existing_paths
                for name in required
            ):
                yield Row(rows[0] | metrics, assembly_type=kind)
            else:
                yield Row(
                    rows[0] | dict.fromkeys(metrics),
                    assembly_type=kind,
                    status="missing_files",
                )
