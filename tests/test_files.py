"""Test job output files by reading them back with plain Python or the library's own readers."""

import csv
import gzip
import io
import json
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from strandloom.cli import get_jobs
from strandloom.layout import ARTIFACTS, artifact_path
from strandloom.operators.placements import DECODED_COLUMNS, decode_sam_records
from strandloom.queries import polishing, reads
from strandloom.scaling.checkpoints import checkpoint
from strandloom.sources.chunks import read_chunks
from strandloom.sources.folders import list_files
from strandloom.sources.text import text_records, write_files
from tests.brute_force import expected_rows
from tests.brute_force.reads import clean_reads
from tests.cohort import CLONE, HYBRID
from tests.support import (
    assert_same_rows,
    to_fastq_text,
    group_rows,
    other_strand,
    read_text,
    collect_rows,
)


def artifact(folder, name, isolate=HYBRID, **columns):
    return folder.joinpath(
        *isolate, ARTIFACTS[name].format(sample=isolate[1], **columns)
    )


def read_json_lines(path):
    return [json.loads(line) for line in read_text(path).split("\n")[:-1]]


def assert_loadable_sam(path):
    lines = [line.split("\t") for line in read_text(path).split("\n")[:-1]]
    contigs = [line[1].removeprefix("SN:") for line in lines if line[0] == "@SQ"]
    records = lines[len(contigs) :]
    assert all(
        re.fullmatch("[!-?A-~]{1,254}", line[0])
        and line[2] in [*contigs, "*"]
        and line[10]
        for line in records
    )
    return records


def make_number_records(spark, count, path):
    return text_records(spark.range(count), lit(path), r"id || '\n'", rank="id")


@pytest.fixture(scope="module")
def inbox(cohort, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inbox")
    for file in cohort.inbox_files:
        if file.content is not None:
            (folder / file.path).parent.mkdir(parents=True, exist_ok=True)
            content = file.content.encode()
            (folder / file.path).write_bytes(
                gzip.compress(content) if file.path.endswith(".gz") else content
            )
    return folder


def test_large_output_is_a_single_file_and_is_overwritten_by_shorter_output(
    spark, cramped_spark, tmp_path
):
    for session, count in [(cramped_spark, 5000), (spark, 3)]:
        [write_result] = write_files(
            tmp_path, make_number_records(session, count, "a/n.txt.gz")
        ).collect()
        expected = "".join(f"{number}\n" for number in range(count))
        assert [(path.name, path.stat().st_size) for path in tmp_path.glob("a/*")] == [
            ("n.txt.gz", write_result.size_bytes)
        ]
        assert read_text(tmp_path / "a/n.txt.gz") == expected
        chunks_df = read_chunks(
            make_number_records(spark, 1, "a/n.txt.gz"), tmp_path, chunk_bytes=999
        ).orderBy("first_line")
        assert "".join(chunk.content for chunk in chunks_df.collect()) == expected


def test_uncompressed_file_is_split_across_tasks(cramped_spark, tmp_path):
    rng = random.Random(0)
    lines = [
        rng.choice(["", "\r", "x" * rng.randrange(90)]) + "\n" for _ in range(400)
    ] + ["end"]
    (tmp_path / "plain.txt").write_bytes("".join(lines).encode())
    chunks = read_chunks(
        list_files(cramped_spark, tmp_path), tmp_path, lines_per_record=4
    )
    chunks = sorted(
        collect_rows(chunks.withColumn("task", spark_partition_id())),
        key=lambda chunk: chunk.first_line,
    )
    assert len({chunk.task for chunk in chunks}) >= 8
    assert all(chunk.first_line % 4 == 0 for chunk in chunks)
    bounds = pairwise([*(chunk.first_line for chunk in chunks), None])
    assert [chunk.content for chunk in chunks] == [
        "".join(lines[start:end]) for start, end in bounds
    ]
    assert chunks[0].first_line == 0


def test_clean_reads_round_trip_through_exported_sam(spark, cohort, tmp_path):
    polishing.export_read_alignments(spark, cohort.folder, tmp_path)
    for mate in (1, 2):
        records = assert_loadable_sam(artifact(tmp_path, "raw_sam", CLONE, mate=mate))
        restored = {
            qname: (other_strand(seq), qual[::-1]) if flag == "16" else (seq, qual)
            for qname, flag, *_, seq, qual in (record[:11] for record in records)
            if int(flag) < 256
        }
        assert restored == {
            r.read_id: (r.seq, r.qual)
            for r in clean_reads(cohort)[CLONE]
            if r.mate == mate
        }
        assert {(record[1], len(record)) for record in records} == {
            ("0", 12),
            ("16", 12),
            ("4", 11),
        }


def test_filtered_sam_drops_rejected_alignments_but_keeps_every_read(
    cramped_spark, cohort, tmp_path
):
    polishing.polish_assemblies(cramped_spark, cohort.folder, tmp_path)
    raw, filtered = (
        assert_loadable_sam(artifact(tmp_path, name, mate=1))
        for name in ("raw_sam", "filtered_sam")
    )
    read_ids = sorted(
        read.read_id for read in clean_reads(cohort)[HYBRID] if read.mate == 1
    )
    for records in (raw, filtered):
        assert (
            sorted(
                record[0]
                for record in records
                if int(record[1]) < 256 and record[10] != "*"
            )
            == read_ids
        )
    assert {(record[0], *record[2:4]) for record in filtered if record[2] != "*"} < {
        (r[0], *r[2:4]) for r in raw
    }
    assert len(filtered) < len(raw)


def test_parts_from_multiple_tasks_are_merged_into_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_files(tmp_path, make_number_records(session, 5000, "n.txt.gz"))
    assert [row.path for row in list_files(spark, tmp_path).collect()] == ["n.txt.gz"]
    assert read_text(tmp_path / "n.txt.gz").split() == list(map(str, range(5000)))


def test_write_files_prevents_path_traversal(spark, tmp_path):
    paths = ["../outside.txt", "/rooted.txt", "x" * 300 + ".txt", "_hidden/a/b/c/d.txt"]
    write_files(
        tmp_path / "out", *(make_number_records(spark, 1, path) for path in paths)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert list_files(spark, tmp_path / "out").where("size_bytes = 2").count() == len(
        paths
    )


def test_write_tasks_are_idempotent(cramped_spark, tmp_path):
    def checkpoint_and_recompute(written_df):
        checkpointed_df = checkpoint(written_df)
        assert_same_rows(written_df.drop("copies"), collect_rows(checkpointed_df))
        return checkpointed_df

    write_files(
        tmp_path,
        make_number_records(cramped_spark, 500, "parts.txt"),
        make_number_records(cramped_spark, 1, "one.txt"),
        store=checkpoint_and_recompute,
    )
    assert read_text(tmp_path / "parts.txt").split() == list(map(str, range(500)))
    assert read_text(tmp_path / "one.txt") == "0\n"


def test_failed_write_preserves_existing_file(spark, tmp_path):
    write_files(tmp_path, make_number_records(spark, 2, "n.txt"))
    with pytest.raises(Exception, match="broken"):
        write_files(
            tmp_path,
            text_records(
                spark.range(9), lit("n.txt"), "if(id < 8, 'x', raise_error('broken'))"
            ),
        )
    assert [path.read_text() for path in tmp_path.rglob("*") if path.is_file()] == [
        "0\n1\n"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "load_runinfo_exports",
        "load_sample_sheets",
        "ingest_fastq_files",
        "ingest_draft_fasta",
    ],
)
def test_loading_from_directory_matches_inbox_table(
    name, spark, cohort, inbox, tmp_path
):
    assert_same_rows(
        get_jobs()[name](spark, "no tables", tmp_path, inbox),
        expected_rows(name, cohort),
    )
    reports = [read_json_lines(path) for path in tmp_path.glob("reports/*")]
    assert reports
    assert all(lines and all(line["path"] for line in lines) for lines in reports)


def test_short_read_files_contain_routed_reads(spark, cohort, tmp_path):
    reads.short_read_qc(spark, cohort.folder, tmp_path)
    reads_by_route = group_rows(
        sorted(expected_rows("short_read_qc", cohort), key=lambda read: read.read_id),
        "isolate",
        "mate",
        "route",
    )
    for mate, route in [(1, "clean"), (2, "clean"), (1, "unpaired"), (2, "unpaired")]:
        fastq_text = read_text(
            artifact(tmp_path, "routed_reads", mate=mate, route=route)
        )
        assert fastq_text == to_fastq_text(reads_by_route[HYBRID, mate, route])
    reports = [
        line
        for path in tmp_path.rglob("*_report.json")
        for line in read_json_lines(path)
    ]
    assert_same_rows(reports, expected_rows("qc_summary", cohort))
    n_quarantined = sum(
        len(read_json_lines(path)) for path in tmp_path.rglob("quarantine/*")
    )
    assert n_quarantined == sum(
        row.malformed_reads for row in cohort.audit_reads if row.kind == "short"
    )
