"""Test how accurately MinHash fingerprints estimate exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from strandloom.llm import queries
from strandloom.llm.fingerprints import MinHasher
from tests.llm.corpus import ALL_DOCS, generate_text
from tests.support import group_rows, collect_rows


def likeness(spark, hasher, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    estimate = hasher.likeness(
        hasher.fingerprint(col("a")), hasher.fingerprint(col("b"))
    )
    return np.array([row[0] for row in pairs_df.select(estimate).collect()])


def make_overlapping_pairs(n_shingles, n_common, n_pairs=120):
    def make_text(pair_id, start):
        return " ".join(f"p{pair_id}w{i}" for i in range(start, start + n_shingles + 4))

    return [
        (make_text(pair_id, 0), make_text(pair_id, n_shingles - n_common))
        for pair_id in range(n_pairs)
    ]


@pytest.mark.parametrize(
    ("bits", "n_shingles", "n_common"),
    [(4, 900, 800), (4, 90, 45), (4, 6, 4), (1, 300, 150), (2, 30, 20), (8, 300, 60)],
)
def test_estimates_are_unbiased_for_dense_and_sparse_bins(
    spark, bits, n_shingles, n_common
):
    estimates = likeness(
        spark, MinHasher(bits=bits), make_overlapping_pairs(n_shingles, n_common)
    )
    assert estimates.mean() == pytest.approx(
        n_common / (2 * n_shingles - n_common), abs=0.015
    )
    assert estimates.std() < (0.075 if bits == 1 else 0.05)


def test_unrelated_texts_have_low_similarity_even_with_one_shingle(spark):
    assert (
        likeness(
            spark,
            MinHasher(),
            [
                *make_overlapping_pairs(1, 0),
                *make_overlapping_pairs(200, 0, 30),
                ("", "ka"),
            ],
        ).max()
        < 0.08
    )


def test_ignores_case_and_whitespace_and_does_not_truncate_long_texts(spark):
    long_text = generate_text("long", 30_000)
    pairs = [
        ("Ka  ri\n", "ka RI"),
        ("", " "),
        (long_text, long_text + generate_text(1, 30_000)),
    ]
    normalized_score, empty_score, extended_score = likeness(spark, MinHasher(), pairs)
    assert normalized_score == empty_score == 1
    assert extended_score == pytest.approx(0.5, abs=0.1)


def test_fingerprints_are_128_bytes_and_match_for_duplicate_texts(spark, corpus_dir):
    rows = collect_rows(queries.document_fingerprints(spark, corpus_dir))
    assert [len(bytes.fromhex(row.fingerprint)) for row in rows] == [128] * len(
        ALL_DOCS
    )
    duplicate_groups = [
        {row.doc_id for row in group}
        for group in group_rows(rows, "fingerprint").values()
        if len(group) > 1
    ]
    duplicate_groups.sort(key=lambda ids: min(ids - {None}))
    assert duplicate_groups == [{4, 112}, {100, 101, 102, None}, {104, 105}, {110}]
