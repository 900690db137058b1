"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from strandloom.llm import queries
from strandloom.llm.components import merge_components
from strandloom.llm.jaccard import JaccardJoin
from strandloom.llm.shingle_sets import BLOCK_BYTES
from strandloom.llm.totals import FAN_OUT
from tests.llm.corpus import (
    ALL_DOCS,
    make_document,
    to_dataframe,
    texts_to_dataframe,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, group_rows, collect_rows


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1, 3])] = [
            f"x{rng.randrange(6)}"
        ] * rng.randrange(2)
    return words


def families(rng):
    """Yield star- and chain-shaped clusters of edited texts, with similarities on both sides of any threshold."""
    for cluster_id in range(12):
        words = split_words(generate_text(cluster_id, rng.choice([12, 40, 90, 200])))
        for _ in range(25):
            variant = apply_random_edits(rng, words, rng.randrange(4))
            words = variant if cluster_id % 2 and len(variant) > 10 else words
            yield " ".join(variant)


def test_matches_reference_sql_on_edge_cases_and_sample_data(
    spark, corpus_dir, data_root, by_sql
):
    for data_dir in (corpus_dir, data_root / "sf0.01"):
        assert_same_rows(
            queries.near_duplicate_components(spark, data_dir),
            by_sql("near_duplicate_components", data_dir),
        )


@pytest.mark.parametrize(("width", "percent", "fan_out"), [(5, 80, 100), (2, 55, 3)])
def test_join_has_no_false_negatives_or_false_positives(spark, width, percent, fan_out):
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES.setting, 9000)
    session.conf.set(FAN_OUT.setting, fan_out)
    texts = [*families(random.Random(percent)), None, ""]
    sets = [shingles(text, width) for text in texts]
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(texts)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    labels = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]

    join = JaccardJoin(texts_to_dataframe(session, texts), width, percent)
    actual = {
        row.doc_id: (row.n_shingles, row.component_id)
        for row in collect_rows(join.with_components())
    }
    assert actual == dict(enumerate(zip(map(len, sets), labels)))
    canonical_edges = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if all(texts.index(texts[n]) == n for n in pair)
    ]
    assert (
        sorted((*sorted(row[:2]), row.jaccard) for row in join.links().collect())
        == canonical_edges
    )
    degrees = {row.doc_id: row.n_links for row in collect_rows(join.with_link_counts())}
    assert degrees == {
        doc_id: sum(doc_id in pair for pair in edges) for doc_id in range(len(texts))
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    other_words = [f"v{i}" for i in range(100)]
    join = JaccardJoin(
        texts_to_dataframe(
            spark, map(" ".join, [words, words[:85], other_words, other_words[:84]])
        ),
        1,
        85,
    )
    assert [
        row.component_id for row in join.with_components().orderBy("doc_id").collect()
    ] == [0, 0, 2, 3]


def test_near_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    def count_and_verify(join, pairs, verify=JaccardJoin._verified):
        comparison_counts.append(pairs.count())
        return verify(join, pairs)

    comparison_counts = []
    rng = random.Random(0)
    words = split_words(generate_text("family", 200))
    near_duplicates = [" ".join(apply_random_edits(rng, words, 2)) for _ in range(1500)]
    shared_passage_texts = [
        f"{generate_text('passage', 100)} {generate_text(i, 30)}" for i in range(1500)
    ]
    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components = JaccardJoin(
        texts_to_dataframe(spark, near_duplicates + shared_passage_texts)
    ).with_components()
    assert components.select("component_id").distinct().count() == 1 + len(
        shared_passage_texts
    )
    assert sum(comparison_counts) <= 3 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_component(spark):
    docs = [
        *ALL_DOCS,
        make_document(None, generate_text("no id") + " ka"),
        make_document(110, generate_text("repeated row"), source="news"),
    ]
    rows_by_id = group_rows(
        collect_rows(JaccardJoin(to_dataframe(spark, docs)).without_near_duplicates()),
        "doc_id",
    )
    expected = {doc.doc_id: 1 for doc in docs if doc.doc_id not in (105, 112, 113)} | {
        111: 2,
        None: 3,
    }
    assert {doc_id: len(rows) for doc_id, rows in rows_by_id.items()} == expected


def test_long_chain_merges_into_one_component(spark):
    vertices = spark.range(302).selectExpr("id", "id AS component")
    merged = merge_components(
        vertices, spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    )
    assert sorted(
        row["count"] for row in merged.groupBy("component").count().collect()
    ) == [1, 301]
