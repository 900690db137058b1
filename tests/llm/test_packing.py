"""Test sequence packing against a brute-force best-fit search, and check the packing invariants."""

import random
import string
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, lit

from strandloom.llm import queries
from strandloom.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_documents,
    with_piece_text,
)
from tests.llm.corpus import (
    ALL_DOCS,
    to_arrow_table,
    make_document,
    to_dataframe,
    generate_text,
    split_words,
)
from tests.support import Row, assert_same_rows, group_rows, collect_rows


def assert_valid_bins(pieces, config):
    for bin_pieces in group_rows(
        (piece for piece in pieces if piece.n_tokens), "bin_id"
    ).values():
        bin_pieces.sort(key=lambda piece: piece.bin_offset)
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in bin_pieces), initial=0
        )
        clusters = [
            piece.cluster_id for piece in bin_pieces if piece.cluster_id is not None
        ]
        assert [piece.bin_offset for piece in bin_pieces] == offsets
        assert total_tokens <= config.capacity
        assert len(clusters) == len(set(clusters))
        assert (
            max(Counter(piece.source for piece in bin_pieces).values())
            <= config.max_per_source
        )


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_best_fit_selects_fullest_compatible_bin(max_per_source):
    rng, bins, expected = random.Random(max_per_source), [], []
    pieces = [
        (rng.randint(1, 60), rng.choice("aaabcd"), rng.choice([None, *range(9)]))
        for _ in range(400)
    ]
    for size, source, cluster in pieces:
        candidate_loads = {
            bin_id: load
            for bin_id, bin_pieces in enumerate(bins)
            if (load := sum(piece[0] for piece in bin_pieces)) + size <= 100
            and sum(piece[1] == source for piece in bin_pieces) < max_per_source
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        }
        bin_id = max(candidate_loads, key=candidate_loads.get, default=len(bins))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, candidate_loads.get(bin_id, 0)))
    assert pack_best_fit(*zip(*pieces), PackingConfig(100, max_per_source)) == expected


def test_packs_every_word_once_on_edge_cases_and_is_deterministic(spark, corpus_dir):
    pieces = collect_rows(queries.packed_sequences(spark, corpus_dir))
    assert_valid_bins(pieces, PackingConfig())
    sizes = [(doc.doc_id, len(split_words(doc.text))) for doc in ALL_DOCS]
    expected = [
        (doc_id, start, min(size - start, 2048))
        for doc_id, size in sizes
        for start in range(0, size or 1, 2048)
    ]
    assert Counter(
        (piece.doc_id, piece.start, piece.n_tokens) for piece in pieces
    ) == Counter(expected)
    assert all((piece.bin_id is None) == (piece.n_tokens == 0) for piece in pieces)
    assert sorted(piece["copy"] for piece in pieces if piece.doc_id == 110) == [0, 1, 2]
    assert_same_rows(pack_documents(to_dataframe(spark, ALL_DOCS[::-1])), pieces)


def test_near_duplicates_never_share_a_bin_even_with_null_ids(spark, tmp_path):
    docs_with_id = [
        make_document(n, f"{generate_text('named', 200)} end{n}", source=f"named {n}")
        for n in range(6)
    ]
    docs_without_id = [
        make_document(
            None, f"{generate_text('unnamed', 200)} end{n}", source=f"unnamed {n}"
        )
        for n in range(6)
    ]
    pq.write_table(
        to_arrow_table(docs_with_id + docs_without_id), tmp_path / "documents.parquet"
    )
    bins = group_rows(
        collect_rows(queries.packed_sequences(spark, str(tmp_path))), "bin_id"
    ).values()
    assert [
        sorted(piece.source.split()[0] for piece in bin_pieces) for bin_pieces in bins
    ] == [["named", "unnamed"]] * 6


def test_concatenated_pieces_reconstruct_documents(spark):
    docs = to_dataframe(spark, ALL_DOCS)
    config = PackingConfig(capacity=50)
    pieces = collect_rows(
        with_piece_text(pack_documents(docs, config), docs, config).orderBy("start")
    )
    assert all(len(split_words(piece.text)) == piece.n_tokens for piece in pieces)
    pieces_per_doc = group_rows(
        (Row(piece, turn=piece["copy"]) for piece in pieces),
        "doc_id",
        "text_hash",
        "turn",
    ).values()
    reconstructed = sorted(
        "".join(piece.text or "" for piece in doc_pieces)
        for doc_pieces in pieces_per_doc
    )
    assert reconstructed == sorted(
        (doc.text or "").rstrip(string.whitespace) for doc in ALL_DOCS
    )


def test_hot_key_is_spread_across_pools_with_adequate_bin_utilization(spark):
    docs = (
        spark.range(9000)
        .selectExpr(
            "if(id % 3 = 0, NULL, id) AS doc_id",
            "string(doc_id % 20) AS source",
            "coalesce(doc_id % 97 + 1, 5) AS n",
        )
        .withColumn("text", lit(""))
    )
    config = PackingConfig(capacity=100, pool_size=1000)
    pieces = collect_rows(
        pack_documents(docs, config, size=col("n"), cluster=coalesce("doc_id", lit(-1)))
    )
    assert_valid_bins(pieces, config)
    assert len(pieces) == 9000
    assert (
        max(Counter(piece.bin_id >> 32 for piece in pieces).values())
        < 1.1 * config.pool_size
    )
    assert sum(piece.n_tokens for piece in pieces) > 0.5 * config.capacity * len(
        group_rows(pieces, "bin_id")
    )


def test_padding_is_under_one_percent_on_sample_data(spark, data_root):
    n_tokens, n_bins = (
        queries.packed_sequences(spark, data_root / "sf0.1")
        .agg(F.sum("n_tokens"), countDistinct("bin_id"))
        .first()
    )
    assert n_tokens > 0.99 * 2048 * n_bins
