"""Test the quality filters against a Python reference, corrupted texts and ground-truth labels."""

import math
import re
from collections import Counter

import pytest

from strandloom.llm import queries
from strandloom.llm.quality import QualityThresholds, fit_references, evaluate_quality
from tests.llm.corpus import (
    CLEAN_DOCS,
    ALL_DOCS,
    make_document,
    to_dataframe,
    texts_to_dataframe,
    generate_text,
    split_words,
)
from tests.support import Row, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(to_dataframe(spark, CLEAN_DOCS))


def compute_base_metrics(doc):
    words = split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return Row(
        doc_id=doc.doc_id,
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall("[#*$%&|<>]", doc.text or "")),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        entropy((p + q) / 2 for p, q in zip(observed_probs, reference_probs))
        - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def test_metrics_match_reference_on_edge_cases_and_clean_texts_are_kept(
    spark, corpus_dir
):
    expected = [compute_base_metrics(doc) for doc in ALL_DOCS]
    actual = collect_rows(queries.document_quality(spark, corpus_dir))
    assert_same_rows(expected, actual)
    assert {row.doc_id for row in actual if row.kept} >= {
        doc.doc_id for doc in CLEAN_DOCS
    } | {108, 109, None}
    assert not any(row.kept for row in actual if row.base_failed)


def test_base_rules_at_boundary_values(spark, references):
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
        "a a a a",
        "x <b>\n\nx <b>\n\n x <b>\nx <b>",
    ]
    expected = [
        compute_base_metrics(make_document(*entry)) for entry in enumerate(texts)
    ]
    assert [row.base_failed for row in expected[:4]] == [True, False, False, True]
    assert_same_rows(
        expected,
        collect_rows(evaluate_quality(texts_to_dataframe(spark, texts), references)),
    )


def test_distances_are_jensen_shannon(spark, references):
    text = generate_text("measured", 300, "vo") + " 42! #"
    [row], [_, reference] = (
        collect_rows(evaluate_quality(texts_to_dataframe(spark, [text]), references)),
        references,
    )
    counts = Counter(split_words(text))
    top_word_counts = [counts[word] for word in reference.words]
    char_classes = [
        str.islower,
        str.isspace,
        str.isupper,
        str.isdigit,
        ".".__eq__,
        "!".__eq__,
        "#".__eq__,
    ]
    assert row.nearest_lang == reference.lang == "vo"
    assert row.word_distance == pytest.approx(
        distance(
            [*top_word_counts, counts.total() - sum(top_word_counts)],
            reference.word_shares,
        )
    )
    assert row.char_distance == pytest.approx(
        distance([sum(map(c, text)) for c in char_classes], reference.char_shares)
    )


def test_reference_words_are_counted_over_all_documents(references):
    counts = Counter(
        word for doc in CLEAN_DOCS if doc.lang == "ka" for word in split_words(doc.text)
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:24]
    assert references[0].words == top_words
    assert references[0].word_shares[:-1] == pytest.approx(
        [counts[word] / counts.total() for word in top_words]
    )


def test_corrupted_texts_passing_base_rules_are_rejected_by_distance(spark, references):
    # These texts are intentionally corrupted.
    words = split_words(generate_text("junk", 200))
    corrupted_texts = [
        "### ".join(words),
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(word + "x" for word in words),
    ]
    scored_df = evaluate_quality(texts_to_dataframe(spark, corrupted_texts), references)
    assert {(row.base_failed, row.kept) for row in collect_rows(scored_df)} == {
        (False, False)
    }


def test_distance_checks_are_skipped_below_minimum_sample_size(spark, references):
    [row] = collect_rows(
        evaluate_quality(
            texts_to_dataframe(spark, ["#1 #2 #3"]),
            references,
            QualityThresholds(min_words=1),
        )
    )
    assert (row.kept, row.char_distance, row.word_distance, row.nearest_lang) == (
        True,
        None,
        None,
        None,
    )


def test_corpus_without_language_labels_fits_single_reference(spark):
    docs = to_dataframe(
        spark,
        (make_document(doc.doc_id, doc.text, lang=None) for doc in CLEAN_DOCS[::2]),
    )
    [reference] = fit_references(docs)
    assert all(row.kept for row in collect_rows(evaluate_quality(docs, [reference])))


def test_rare_language_label_does_not_create_reference(spark):
    docs = to_dataframe(
        spark, [*CLEAN_DOCS, make_document(999, "a### b###", lang="xx")]
    )
    assert [reference.lang for reference in fit_references(docs)] == ["ka", "vo"]


def test_predictions_match_ground_truth_labels(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    rows = collect_rows(
        queries.document_quality(spark, data_root / "sf0.01").join(labels, "doc_id")
    )
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if row.quality == label and row.n_words >= 50
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0
