"""Test the balance and stability of the slot lookup table, and the assignment of documents to shards."""

from collections import Counter

import pytest

from strandloom.llm import queries
from strandloom.llm.sharding import (
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)
from tests.llm.corpus import ALL_DOCS, to_dataframe
from tests.support import assert_same_rows, group_rows, collect_rows


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(shard_names(100))
    assert set(Counter(slot_table).values()) == {655, 656}
    assert build_slot_table(reversed(shard_names(100))) == slot_table


def test_adding_shard_remaps_few_slots_between_existing_shards():
    before = build_slot_table(shard_names(50))
    after = build_slot_table(shard_names(51))
    assert sum(
        old != new != "shard-00050" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("n_shards", "n_slots"), [(0, 7), (3, 9), (8, 7), (1, 2**31 - 1)]
)
def test_raises_on_invalid_shard_or_slot_count(n_shards, n_slots):
    with pytest.raises(ValueError, match="prime"):
        build_slot_table(shard_names(n_shards), n_slots)


def test_shard_assignments_match_slot_table(spark, corpus_dir):
    assignments = collect_rows(queries.shard_placement(spark, corpus_dir))
    slot_table = build_slot_table(shard_names(queries.N_SHARDS))
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc.doc_id for doc in ALL_DOCS
    )
    assert all(row.shard == slot_table[row.slot] for row in assignments)
    n_slots = {
        doc_id: len({row.slot for row in rows})
        for doc_id, rows in group_rows(assignments, "doc_id").items()
    }
    assert (n_slots[110], n_slots[111], n_slots[None]) == (1, 1, 3)


def test_duplicate_texts_are_distributed_evenly(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'the same' AS text")
    shard_counts = (
        assign_shards(docs, build_slot_table(shard_names(10), 1009))
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [row["count"] for row in shard_counts] == pytest.approx(
        [4000] * 10, rel=0.06
    )


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        to_dataframe(spark, ALL_DOCS), build_slot_table(shard_names(4), 101)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), collect_rows(sharded_df)
    )


def test_query_writes_shards_when_given_output_path(spark, corpus_dir, tmp_path):
    sharded_df = queries.shard_placement(spark, corpus_dir, str(tmp_path / "shards"))
    assert_same_rows(
        sharded_df, collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    )
