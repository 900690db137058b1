"""Test language identification accuracy on held-out documents, and its rejection criteria."""

import zlib

import pytest

from strandloom.llm import queries
from strandloom.llm.language import fit_dictionaries, identify_language
from tests.llm.corpus import (
    CLEAN_DOCS,
    ALL_DOCS,
    make_document,
    to_dataframe,
    texts_to_dataframe,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def is_held_out(doc):
    return doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(to_dataframe(spark, CLEAN_DOCS))


@pytest.fixture(scope="module")
def predictions(spark, corpus_dir):
    return collect_rows(queries.document_languages(spark, corpus_dir))


def test_every_row_gets_a_prediction(predictions):
    assert len(predictions) == len(ALL_DOCS)
    assert all(
        row.held_out == is_held_out(row) and 0 <= row.score <= 1 for row in predictions
    )
    actual = {row.doc_id: (row.lang_pred, row.kept) for row in predictions}
    assert all(actual[doc.doc_id] == (doc.lang, True) for doc in CLEAN_DOCS)
    assert {actual[doc_id] for doc_id in (100, 101, 102, 103)} == {("und", False)}
    assert actual[107] == actual[108] == ("ka", True)
    assert actual[104][0] in ("ka", "vo")


def test_held_out_labels_do_not_leak_into_training(spark, predictions, tmp_path):
    relabelled = (doc | {"lang": "zz"} if is_held_out(doc) else doc for doc in ALL_DOCS)
    to_dataframe(spark, relabelled).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    rows = collect_rows(
        queries.document_languages(spark, data_root / "sf0.01")
        .join(docs, "doc_id")
        .where("held_out")
    )
    assert (
        sum(row.kept and row.lang_pred == row.lang for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_unknown_script_is_rejected(spark, dictionaries):
    cyrillic = (
        generate_text("unknown")
        .lower()
        .translate({codepoint: codepoint + 975 for codepoint in range(97, 123)})
    )
    [row] = collect_rows(
        identify_language(texts_to_dataframe(spark, [cyrillic]), dictionaries)
    )
    assert row.lang_pred in dictionaries
    assert not row.kept


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    [row] = collect_rows(
        identify_language(
            texts_to_dataframe(spark, [generate_text(1)]),
            dict.fromkeys("ba", dictionaries["ka"]),
        )
    )
    assert (row.lang_pred, row.score, row.kept) == ("a", 0, False)


def test_prediction_uses_full_text(spark, dictionaries):
    text = (
        generate_text("opening", 2000, "vo") + "\n" + generate_text("body", 9000, "ka")
    )
    assert (
        collect_rows(
            identify_language(texts_to_dataframe(spark, [text]), dictionaries)
        )[0].lang_pred
        == "ka"
    )


def test_handles_one_or_zero_languages(spark, dictionaries):
    docs = texts_to_dataframe(spark, [generate_text("alone")])
    assert collect_rows(identify_language(docs, {"ka": dictionaries["ka"]}))[0].kept
    assert (
        fit_dictionaries(
            to_dataframe(
                spark, [make_document(1, "ka", lang=None), make_document(2, "42")]
            )
        )
        == {}
    )
    assert collect_rows(identify_language(docs, {}))[0].lang_pred == "und"


def test_sample_and_dictionary_sizes_are_bounded(spark):
    docs = to_dataframe(
        spark, (make_document(doc_id, "w" * (doc_id + 1)) for doc_id in range(200))
    )
    assert 0 < len(fit_dictionaries(docs, docs_per_language=20)["ka"].split()) <= 20
    assert 300 < len(fit_dictionaries(docs, dictionary_bytes=500)["ka"]) <= 500
