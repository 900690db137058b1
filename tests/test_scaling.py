"""Test code paths for large or skewed data, triggered by low limits. These paths must not change any result."""

import random
from itertools import accumulate, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import desc

from strandloom.scaling.checkpoints import get_checkpoint_dir
from strandloom.scaling.components import connected_components
from strandloom.scaling.skew import attach, with_shard_count, with_exclusive_cumsum
from strandloom.sources import folders
from tests.brute_force.graphs import label_components
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def results(run_ahead, cramped_spark, cohort):
    return run_ahead(cramped_spark, cohort)


@pytest.fixture(scope="module")
def skewed(cramped_spark):
    return cramped_spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(nullif(id % 50, 7))) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(cramped_spark, skewed, how):
    lookup_df = cramped_spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key string, fact int"
    )
    assert_same_rows(
        attach(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_only_hot_keys_are_sharded(skewed):
    shard_counts_df, any_oversized = with_shard_count(skewed, ["key"], "1", 30)
    assert any_oversized
    assert {(row.key == "hot", row.n_shards) for row in shard_counts_df.collect()} == {
        (True, 7),
        (False, 1),
    }


def test_exclusive_cumsum_spans_range_partitions(skewed):
    hot_key_df = with_exclusive_cumsum(
        skewed.dropna(), ["key"], [desc("id")], "id", "before"
    ).where("key = 'hot'")
    ids = range(597, -1, -3)
    assert {row.id: row.before for row in hot_key_df.collect()} == dict(
        zip(ids, accumulate(ids, initial=0))
    )


def test_connected_components_of_long_path_and_star_graphs(cramped_spark):
    path_nodes = [f"{i:03}" for i in range(150)]
    edges = [
        *pairwise(path_nodes),
        *(("hub", f"leaf{i}") for i in range(60)),
        ("x", "y"),
        ("y", "x"),
    ]
    random.Random(0).shuffle(edges)
    edges_df = cramped_spark.createDataFrame(
        [("graph", *edge) for edge in edges], "graph string, a string, b string"
    )
    actual = {
        row.node: row.component
        for row in connected_components(edges_df, ["graph"]).collect()
    }
    assert actual == label_components({node for edge in edges for node in edge}, edges)


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///checkpoints"
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_path_without_scheme_resolves_to_default_file_system(spark, monkeypatch):
    assert folders.Folder.at("/lab/results").uri == "file:/lab/results"
    assert spark.sql("SET fs.defaultFS").first().value == "file:///"
    monkeypatch.setattr(folders, "_default_file_system", lambda: "mock:///")
    assert folders.Folder.at("/lab/results").uri == "mock:/lab/results"
    with pytest.raises(ValueError, match="absolute"):
        folders.Folder.at("results")
