"""Test streaming queries across multiple micro-batches with duplicate input, a crash and restarts."""

import gzip

import pytest
from pyspark.errors import StreamingQueryException

from strandloom.queries import streams
from strandloom.sources.batches import Batch, BatchLog
from strandloom.sources.folders import stream_files
from strandloom.streaming.reads import FastqArrivals
from tests.brute_force import expected_rows
from tests.brute_force.reads import clean_reads
from tests.cohort import write_table
from tests.support import assert_same_rows

INPUT_TABLES = {
    "stream_runinfo_registry": "runinfo",
    "stream_fastq_arrivals": "inbox_files",
    "stream_ready_isolates": "file_listing",
    "stream_short_read_qc": "short_reads",
    "stream_long_read_yield": "long_reads",
}


def split_into_deliveries(table_name, rows):
    """Split rows into three overlapping batches, keeping runinfo exports intact and in order."""
    buckets = [
        row.export_id // 42 if table_name == "runinfo" else i % 4
        for i, row in enumerate(rows)
    ]
    return [
        [
            row.values()
            for row, bucket in zip(rows, buckets)
            if bucket in (start, start + 1)
        ]
        for start in range(3)
    ]


@pytest.mark.parametrize(
    ("name", "crash_after_commit"),
    [*zip(INPUT_TABLES, [True, False, True, True, False])],
)
def test_batching_and_crashes_do_not_change_the_result(
    name, crash_after_commit, spark, cohort, tmp_path, monkeypatch
):
    def commit_with_crash(batch, original_commit=Batch.commit):
        if crash_after_commit:
            original_commit(batch)
        raise InterruptedError

    table_name = INPUT_TABLES[name]
    state_dir = tmp_path / "state"
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()
    write_table(
        tmp_path / "sample_sheets.parquet",
        "sample_sheets",
        (row.values() for row in cohort.sample_sheets),
    )
    assert getattr(streams, name)(spark, tmp_path, state_dir).count() == 0
    for batch_id, rows in enumerate(
        split_into_deliveries(table_name, getattr(cohort, table_name))
    ):
        write_table(input_dir / f"{batch_id}.parquet", table_name, rows)
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Batch, "commit", commit_with_crash)
                getattr(streams, name)(spark, tmp_path, state_dir)
        else:
            result_df = getattr(streams, name)(spark, tmp_path, state_dir)
    assert_same_rows(result_df, expected_rows(name, cohort))

    log = BatchLog(spark, state_dir / "tables")
    assert list(log.committed()) == [0, 1, 2]
    if name == "stream_short_read_qc":
        assert_same_rows(
            log.everything("clean"),
            (read for reads in clean_reads(cohort).values() for read in reads),
        )
    if name == "stream_fastq_arrivals":
        stored_counts = (
            log.everything("reads").count(),
            log.everything("quarantine").count(),
        )
        assert (
            stored_counts
            == result_df.selectExpr(
                "sum(valid_records)", "sum(invalid_records)"
            ).first()
        )


def test_ingests_new_files_from_reads_dir(spark, tmp_path):
    reads_dir = tmp_path / "raw_sequencing_reads"
    reads_dir.mkdir()
    job = FastqArrivals(spark, tmp_path / "state", project_dir=tmp_path)
    record = b"@r\nACGT\n+\nIIII\n"
    for name, content in {
        "a 100%.fastq.gz": gzip.compress(record * 3),
        "b.fastq": record + b"@cut\nAC",
    }.items():
        (reads_dir / name).write_bytes(content)
        file_stats_df = job.catch_up(stream_files(spark, tmp_path, reads_dir.name))
    assert sorted(file_stats_df.collect()) == [
        ("raw_sequencing_reads/a 100%.fastq.gz", 3, 0, 12, 4, "ok"),
        ("raw_sequencing_reads/b.fastq", 1, 1, 4, 4, "damaged"),
    ]
