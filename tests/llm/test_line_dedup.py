"""Test the suffix array against a naive suffix sort, and line deduplication against SQL and Python references."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strandloom.llm import queries
from strandloom.llm.line_dedup import delete_repeated_runs, find_duplicate_runs
from strandloom.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    make_document,
    to_dataframe,
    texts_to_dataframe,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def dedup_lines_brute_force(texts, min_lines, min_words_alone):
    seen = set()
    for text in texts:
        lines = text.split("\n")
        line_nos, duplicates = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ], set()
        for start, line_no in enumerate(line_nos):
            for length in {
                min_lines,
                1 if len(split_words(lines[line_no])) >= min_words_alone else min_lines,
            }:
                run = tuple(lines[n] for n in line_nos[start : start + length])
                if len(run) == length:
                    duplicates.update(
                        range(start, start + length) if run in seen else []
                    )
                    seen.add(run)
        deleted = {
            n
            for i in duplicates
            for n in range(
                line_nos[i], line_nos[i + 1] if i + 1 in duplicates else line_nos[i] + 1
            )
        }
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        ), len(deleted)


def test_suffix_ranks_and_lcp_match_naive_sort(cramped_spark):
    rng = random.Random(0)
    base = rng.choices(range(3), k=20)
    sequences = [
        base,
        base,
        base[:17],
        [*base[:11], 7, *base[12:]],
        [1] * 13,
        [0, 1] * 6,
        [9],
    ]
    rows = [
        (text_no, *entry)
        for text_no, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    symbols = cramped_spark.createDataFrame(
        rows, "text_no int, position int, symbol bigint"
    )
    suffixes, entries = build_suffix_array(
        symbols, ["text_no"], [F.count("*").alias("copies")], first_width=2
    )
    all_suffixes = [
        tuple(sequences[text_no][position:]) for text_no, position, _ in rows
    ]
    sorted_suffixes = sorted(set(all_suffixes))
    actual = collect_rows(suffixes.join(entries, "sort_key"))
    assert len(actual) == len(rows)
    for row in actual:
        suffix = tuple(sequences[row.text_no][row.position :])
        assert (sorted_suffixes[row.rank], row.length, row.copies) == (
            suffix,
            len(suffix),
            all_suffixes.count(suffix),
        )
        assert row.lcp == (
            len(commonprefix(sorted_suffixes[row.rank - 1 : row.rank + 1]))
            if row.rank
            else 0
        )


def test_matches_reference_sql_on_edge_cases_and_sample_data(
    spark, corpus_dir, data_root, by_sql
):
    for data_dir in (corpus_dir, data_root / "sf0.01"):
        assert_same_rows(
            queries.deduplicated_lines(spark, data_dir),
            by_sql("deduplicated_lines", data_dir),
        )


@pytest.mark.parametrize(("min_lines", "min_words_alone"), [(1, 9), (4, 3), (20, 9)])
def test_deletions_match_brute_force(spark, min_lines, min_words_alone):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(
            rng.choices(["a", "b", "c c", "d d d", "e", "", " "], k=rng.randrange(50))
        )
        for _ in range(40)
    ]
    texts += [
        "own\n" + texts[0] + "\n" + texts[1],
        "z\n" * 45,
        max(texts, key=len)[:-4],
    ]
    actual = (
        delete_repeated_runs(
            texts_to_dataframe(spark, texts), min_lines, min_words_alone
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = list(dedup_lines_brute_force(texts, min_lines, min_words_alone))
    assert [(row.text, row.n_deleted_lines) for row in actual] == expected


def test_intervals_cover_full_runs_and_report_first_occurrence(spark):
    run = "\n".join(f"line{i}" for i in range(40))
    docs = to_dataframe(
        spark,
        [
            make_document(None, f"{run}\nx"),
            make_document(7, f"y\n\n{run}\ny\nend"),
            make_document(3, f"x\n{run}\nx"),
        ],
    )
    max_run_lengths = (
        find_duplicate_runs(docs, 2, 5)
        .groupBy("doc_id")
        .agg(F.max(col("end") - col("start")))
    )
    assert dict(max_run_lengths.collect()) == {7: 40, None: 40}
    assert {
        row.doc_id: (row.text, row.deleted_runs)
        for row in collect_rows(delete_repeated_runs(docs))
    } == {
        3: (f"x\n{run}\nx", []),
        7: ("y\n\ny\nend", [{"start": 2, "end": 42, "first_doc_id": 3}]),
        None: ("", [{"start": 0, "end": 41, "first_doc_id": 3}]),
    }


def test_removes_single_duplicate_lines_if_long_or_frequent(spark):
    # The URL and the boilerplate notices are synthetic test data.
    removed_lines = {
        "https://example.org/a/long/path": 2,
        "語" * 30: 2,
        "All rights reserved.": 10,
    }
    retained_lines = {"\U0001f600" * 29: 2, " " * 40 + "}": 2, "Thank you.": 9}
    lines = [
        (line, occurrence)
        for line, count in (removed_lines | retained_lines).items()
        for occurrence in range(count)
    ]
    rows = [
        make_document(doc_id, f"own{doc_id}\n{line}")
        for doc_id, (line, _) in enumerate(lines)
    ]
    # A duplicate row counts as the same document, so it does not increase line frequencies.
    actual = collect_rows(delete_repeated_runs(to_dataframe(spark, [*rows, rows[-1]])))
    assert {row.doc_id: row.text for row in actual} == {
        doc_id: (
            f"own{doc_id}"
            if occurrence and line in removed_lines
            else rows[doc_id].text
        )
        for doc_id, (line, occurrence) in enumerate(lines)
    }
