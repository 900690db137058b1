"""Test rerunning jobs on the same directory after success, after an interruption and with additional input."""

import pytest
from pyspark.sql.functions import concat, concat_ws, lit

from strandloom.layout import curated_sheet
from strandloom.plans import curation
from strandloom.queries import files, reads, samples
from strandloom.sources.batches import Batch, BatchLog
from strandloom.sources.tables import read_table
from tests.brute_force.reads import kept_reads
from tests.support import (
    Row,
    assert_same_rows,
    to_fastq_text,
    group_rows,
    modification_times,
    read_text,
    collect_rows,
)


def stop(*_, **__):
    raise InterruptedError


def test_sample_sheet_curation_is_idempotent(spark, cohort, tmp_path):
    manual_sheet = tmp_path / "samples/short_assembly/lab.csv"
    manual_sheet.parent.mkdir(parents=True)
    manual_sheet.write_text("sample\nmine\n")
    samples.curate_sample_sheets(spark, cohort.folder, tmp_path)
    sheets = {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
    rerun_df = curation.curate_sample_sheets(
        read_table(spark, cohort.folder, "runinfo"), tmp_path / "samples"
    )
    assert {path: path.read_bytes() for path in tmp_path.rglob("*.csv")} == sheets
    assert sheets.pop(manual_sheet) == b"sample\nmine\n"
    header = b"BioSample,BioProject,sample,library_ID,short_R1_filename,short_R2_filename,long_filename\n"
    assert [content[: len(header)] for content in sheets.values()] == [header] * 3
    expected = (
        Row({name: value or None for name, value in row.items()}, export_id=None)
        for row in cohort.curate_sample_sheets
    )
    assert_same_rows(rerun_df, expected)


def test_malformed_sheet_is_not_overwritten(spark, cohort, tmp_path):
    sheet = tmp_path / curated_sheet("long")
    sheet.parent.mkdir()
    sheet.write_text("sample,library_ID\ns,L\n")
    with pytest.raises(ValueError, match="lacks BioSample"):
        curation.curate_sample_sheets(
            read_table(spark, cohort.folder, "runinfo"), tmp_path
        )
    assert sheet.read_text() == "sample,library_ID\ns,L\n"


def test_catalog_upsert_ignores_order_duplicates_and_uncommitted_batches(
    spark, cohort, tmp_path, monkeypatch
):
    runinfo_df = read_table(spark, cohort.folder, "runinfo")
    committed_rows = collect_rows(
        curation.upsert_run_catalog(runinfo_df.where("export_id % 2 = 1"), tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Batch, "commit", stop)
        curation.upsert_run_catalog(runinfo_df, tmp_path)
    assert_same_rows(
        BatchLog(spark, tmp_path).latest("runs").drop("export_file"), committed_rows
    )
    assert_same_rows(
        curation.upsert_run_catalog(runinfo_df, tmp_path), cohort.upsert_run_catalog
    )


def test_refetches_only_accessions_with_missing_files(spark, cohort, tmp_path):
    files.fetch_reads(spark, cohort.folder, tmp_path)
    deleted_read = next(read for read in cohort.fetch_reads if read.mate == 2)
    (tmp_path / deleted_read.path).unlink()
    rerun_df = files.fetch_reads(spark, cohort.folder, tmp_path)
    assert_same_rows(
        rerun_df,
        (
            read
            for read in cohort.fetch_reads
            if read.accession == deleted_read.accession and read.mate
        ),
    )
    for path, expected_reads in group_rows(
        sorted(cohort.fetch_reads, key=lambda read: read.spot_no), "path"
    ).items():
        assert read_text(tmp_path / path) == to_fastq_text(expected_reads)
    assert sum(path.stat().st_size > 0 for path in tmp_path.glob("reports/*")) == 3


def test_second_resume_writes_nothing(spark, cohort, tmp_path):
    first_run = collect_rows(reads.resume_read_qc(spark, cohort.folder, tmp_path))
    mtimes = modification_times(tmp_path)
    assert len(mtimes) == sum(
        {"short_qc": 6, "long_qc": 1}[row.stage]
        for row in first_run
        if row.action == "redone"
    )
    assert (
        reads.resume_read_qc(spark, cohort.folder, tmp_path)
        .where("action = 'redone'")
        .count()
        == 0
    )
    assert modification_times(tmp_path) == mtimes


def filter_isolates(df, *isolates):
    return df.where(
        concat_ws("/", "library_id", "sample").isin(*map("/".join, isolates))
    )


def corrupt_sequences(df):
    return df.withColumn("seq", concat("seq", lit("?")))
