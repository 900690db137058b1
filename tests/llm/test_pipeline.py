"""Test the pipeline stage by stage on a corpus designed to exercise every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from strandloom.llm.documents import COLUMNS, read_documents
from strandloom.llm.packing import PackingConfig
from strandloom.scaling.checkpoints import checkpoint
from tests.llm.corpus import (
    CLEAN_DOCS,
    ALL_DOCS,
    make_document,
    to_dataframe,
    generate_text,
    split_words,
)
from tests.llm.test_packing import assert_valid_bins
from tests.support import assert_same_rows, collect_rows

DUPLICATE_PASSAGE = generate_text("passage", 60).replace("\n", " ")
INJECTED_DOCS = [
    make_document(200, f"{generate_text(200)}\n{DUPLICATE_PASSAGE}"),
    make_document(201, f"{DUPLICATE_PASSAGE}\n{generate_text(201)}"),
    make_document(202, CLEAN_DOCS[30].text.replace("\n", " ") + " Kari."),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    to_dataframe(spark, ALL_DOCS + INJECTED_DOCS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs = read_documents(spark, folder)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(COLUMNS.items())
        docs = checkpoint(stage(spark, docs, folder), as_table=True)
        stage_outputs[name] = collect_rows(docs)
    return stage_outputs


def dropped_doc_ids(input_docs, output_docs):
    return Counter(doc.doc_id for doc in input_docs) - Counter(
        doc.doc_id for doc in output_docs
    )


def test_drops_documents_with_undetermined_language(after):
    assert (
        {100, 101, 102, 103, None}
        <= set(dropped_doc_ids(ALL_DOCS, after["language_id"]))
        <= {*range(100, 107), None}
    )
    assert [doc.lang for doc in after["language_id"] if doc.doc_id == 108] == ["ka"]


def test_removes_duplicate_lines(after):
    texts = {doc.doc_id: doc.text for doc in after["line_dedup"]}
    assert dropped_doc_ids(after["language_id"], after["line_dedup"]) == {112: 1}
    assert (texts[200], texts[201]) == (INJECTED_DOCS[0].text, generate_text(201))
    assert all(doc.n_chars == len(doc.text) for doc in after["line_dedup"])


def test_removes_near_and_exact_duplicates_and_preserves_clean_documents(after):
    dropped = dropped_doc_ids(after["line_dedup"], after["near_duplicates"])
    assert {doc_id: n for doc_id, n in dropped.items() if doc_id != 105} == {
        110: 2,
        202: 1,
    }
    assert all(doc in after["near_duplicates"] for doc in CLEAN_DOCS)


def test_mix_upsamples_by_50_percent_and_is_fully_packed(after):
    n_input_words, n_mixed_words = (
        sum(len(split_words(doc.text)) for doc in after[name])
        for name in ("near_duplicates", "source_mix")
    )
    assert n_mixed_words == pytest.approx(1.5 * n_input_words, abs=3)
    assert sum(piece.n_tokens for piece in after["packing"]) == n_mixed_words
    assert (
        sum(len(split_words(piece.text)) for piece in after["packing"]) == n_mixed_words
    )
    assert_valid_bins(after["packing"], PackingConfig())


def test_run_applies_all_stages(spark, folder, after):
    assert_same_rows(corpus_pipeline.run(spark, folder), after["packing"])
