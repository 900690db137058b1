"""Brute-force reference implementations of text file ingestion and of resuming an interrupted run."""

import re
from datetime import datetime

from tests.brute_force.reads import clean_reads, kept_reads
from tests.support import Row, group_rows

EXPORT_HEADER = "Run ReleaseDate bases LibraryStrategy LibrarySource LibraryLayout BioProject BioSample SampleName"
EXPORT_COLUMNS = "run release_date bases library_strategy library_source library_layout bioproject biosample sample_name"
DRAFT_PATH_PATTERN = r"results/([^/]+)/hybrid_assembly/([^/]+)/assembly/Autocycler/input_assemblies/([^/]+)_([0-9]{2})\.fasta"
STAGES = {
    "short_qc": (
        "hybrid short",
        "r1_path r2_path",
        "r1_clean r2_clean qc_html qc_json",
    ),
    "assembly": ("short", "r1_clean r2_clean", "assembly"),
    "long_qc": ("hybrid", "long_path", "long_clean"),
    "consensus": ("hybrid", "long_clean", "consensus"),
    "polished": ("hybrid", "consensus r1_clean r2_clean", "polished"),
    "metrics": ("hybrid", "consensus polished", "metrics"),
}


def parse_csv_columns(content, names):
    """Return the requested columns of each CSV record, or an empty list if any is missing from the header."""
    records, fields = [], []
    for field, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)',
        (content or "").removeprefix("\ufeff") + "\n",
    ):
        fields.append(field)
        if delimiter != ",":
            if fields != [""]:
                records.append(
                    [
                        text[1:-1].replace('""', '"') if text[:1] == '"' else text
                        for text in fields
                    ]
                )
            fields = []
    header, *data_rows = records or [[]]
    if not set(names) <= set(header):
        return []
    return [
        [(record + [""] * len(header))[header.index(name)] or None for name in names]
        for record in data_rows
    ]


def _parse_timestamp(text):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text)
            else None
        )
    except ValueError:
        return None


def load_runinfo_exports(tables):
    for file in tables.inbox_files:
        if file.path.endswith("_SraRunInfo.csv"):
            records = (
                record
                for record in parse_csv_columns(file.content, EXPORT_HEADER.split())
                if record[0] != "Run"
            )
            for record_no, record in enumerate(records, 1):
                row = Row(
                    zip(EXPORT_COLUMNS.split(), record),
                    path=file.path,
                    record_no=record_no,
                )
                bases = (
                    int(row.bases)
                    if re.fullmatch("[0-9]{1,18}", row.bases or "")
                    else None
                )
                yield Row(
                    row,
                    bases=bases,
                    release_date=_parse_timestamp(row.release_date or ""),
                )


def load_sample_sheets(tables):
    for file in tables.inbox_files:
        if path_match := re.fullmatch(
            r"samples/(hybrid|short)_assembly/[^/]*\.csv", file.path
        ):
            names = ["sample", "library_ID", "short_R1_filename", "short_R2_filename"]
            names += ["long_filename"] if path_match[1] == "hybrid" else []
            for record_no, record in enumerate(
                parse_csv_columns(file.content, names), 1
            ):
                values = {"long_filename": None} | dict(
                    zip(map(str.lower, names), record)
                )
                yield Row(
                    values,
                    path=file.path,
                    record_no=record_no,
                    assembly_type=path_match[1],
                )


def parse_fastq_records(content):
    """Yield a Row for each valid FASTQ record and None for each invalid one."""
    lines = re.split(r"\r?\n", content or "")
    while lines and not lines[-1]:
        lines.pop()
    for offset in range(0, len(lines), 4):
        header, seq, separator, qual = (lines[offset : offset + 4] + [""] * 3)[:4]
        is_well_formed = (
            re.fullmatch("[ACGTN]+", seq)
            and re.fullmatch("[!-~]+", qual)
            and len(seq) == len(qual)
        )
        read_id = re.sub(r"/[12]\Z", "", re.split("[ \t]", header[1:])[0])
        record = Row(record_no=offset // 4 + 1, read_id=read_id, seq=seq, qual=qual)
        yield (
            record
            if is_well_formed and header[:1] == "@" and separator[:1] == "+"
            else None
        )


def ingest_fastq_files(tables):
    content_by_path = {file.path: file.content for file in tables.inbox_files}
    for isolate, rows in group_rows(load_sample_sheets(tables), "isolate").items():
        first_row = min(rows, key=lambda row: (row.path, row.record_no))
        for mate, filename in enumerate(
            [
                first_row.long_filename,
                first_row.short_r1_filename,
                first_row.short_r2_filename,
            ]
        ):
            if filename and None not in isolate:
                path = (
                    filename
                    if filename.startswith("/")
                    else f"raw_sequencing_reads/{filename}"
                )
                for record in filter(
                    None, parse_fastq_records(content_by_path.get(path))
                ):
                    yield Row(first_row | record, mate=mate, path=path)


def stream_fastq_arrivals(tables):
    for file in tables.inbox_files:
        if file.path.startswith("raw_sequencing_reads/") and file.path.endswith(
            (".fastq", ".fastq.gz")
        ):
            records = list(parse_fastq_records(file.content))
            lengths = [len(record.seq) for record in records if record]
            yield Row(
                file,
                valid_records=len(lengths),
                invalid_records=records.count(None),
                total_bases=sum(lengths),
                longest_read=max(lengths, default=None),
                status="damaged" if None in records else "ok" if records else "empty",
            )


def _get_header_tag(header, key):
    return next(
        (
            token.removeprefix(key)
            for token in re.split("[ \t]", header)
            if token.startswith(key)
        ),
        "",
    )


def ingest_draft_fasta(tables):
    for file in tables.inbox_files:
        if path_match := re.fullmatch(DRAFT_PATH_PATTERN, file.path):
            draft = Row(
                zip(
                    ["library_id", "sample", "assembler", "subset"], path_match.groups()
                )
            )
            records = []
            for line in re.split(r"\r?\n", file.content or ""):
                if line.startswith(">"):
                    records.append([line[1:], ""])
                elif records:
                    records[-1][1] += line
            for record_no, (header, seq) in enumerate(records, 1):
                if re.fullmatch("[ACGTNacgtn]+", seq):
                    depth = _get_header_tag(header, "depth=")
                    yield Row(
                        draft,
                        contig_id=f"{draft.assembler}_{draft.subset}_{record_no}",
                        header=header,
                        seq=seq.upper(),
                        contig_length=len(seq),
                        depth=(
                            float(depth)
                            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", depth)
                            else None
                        ),
                        circular=_get_header_tag(header, "circular=").lower() == "true",
                    )


def pending_stages(tables):
    mtime_by_path = {
        file.path: file.modified_at
        for file in tables.file_listing
        if not file.incomplete
    }
    expected_files = group_rows(
        tables.result_manifest_status, "assembly_type", "isolate"
    )
    for target in tables.resolve_read_paths:
        paths = target | {
            file.artifact: file.path
            for file in expected_files[target.assembly_type, target.isolate]
        }
        status_by_artifact = {}
        for stage, spec in STAGES.items():
            assembly_types, inputs, outputs = map(str.split, spec)
            if target.assembly_type not in assembly_types:
                continue
            upstream_statuses = {
                status_by_artifact[name]
                for name in inputs
                if name in status_by_artifact
            }
            input_mtimes, output_mtimes = (
                [mtime_by_path.get(paths[name]) for name in names]
                for names in (inputs, outputs)
            )
            is_stale = any(
                in_mtime and out_mtime and in_mtime > out_mtime
                for in_mtime in input_mtimes
                for out_mtime in output_mtimes
            )
            if (
                all(paths[name] in mtime_by_path for name in outputs)
                and upstream_statuses <= {"done"}
                and not is_stale
            ):
                status = "done"
            elif "blocked" in upstream_statuses or any(
                name.endswith("_path") and paths[name] not in mtime_by_path
                for name in inputs
            ):
                status = "blocked"
            else:
                status = "run"
            status_by_artifact |= dict.fromkeys(outputs, status)
            yield Row(target, stage=stage, status=status)


def resume_read_qc(tables):
    passing_reads = {"short_qc": clean_reads(tables), "long_qc": kept_reads(tables)}
    for row in pending_stages(tables):
        if row.stage in passing_reads and row.status == "run":
            lengths = [len(read.seq) for read in passing_reads[row.stage][row.isolate]]
            action = "redone" if lengths else "no_reads"
            yield Row(
                row,
                action=action,
                reads_written=len(lengths),
                bases_written=sum(lengths),
            )
        elif row.stage in passing_reads:
            yield Row(
                row,
                action=row.status.replace("done", "skipped"),
                reads_written=None,
                bases_written=None,
            )
