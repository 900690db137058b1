"""Connected components of many graphs at once, any of which may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandloom.kernels.graphs import label_components
from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate
from strandloom.scaling.skew import apply_per_shard, attach, with_row_shard_count


def connected_components(
    edges: DataFrame, keys: Sequence[str], depth: int = 0
) -> DataFrame:
    """Label each non-isolated `node` in `edges` (`keys`, `a`, `b`) with the smallest node in its component.

    Graphs that fit in one shard are labelled with union-find. Larger graphs are contracted first: each node merges
    into its lowest-hash neighbour, which removes a constant fraction of the nodes (Lacki, Mirrokni and
    Wlodarczyk 2018). `depth` is the number of contraction rounds so far and salts the hash.
    """
    edges = edges.where("a != b").selectExpr(
        *keys, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, n_edges = (
        checkpoint_with_aggregate(edges.distinct(), as_table=True)
        if depth
        else checkpoint_with_aggregate(edges)
    )
    sized_edges, any_oversized = with_row_shard_count(edges, keys, n_edges)
    single_shard_edges = sized_edges.where("n_shards = 1").selectExpr(
        *keys, "0 AS shard", "a", "b"
    )
    labels = apply_per_shard(
        single_shard_edges, keys, label_components, "node string, component string"
    )
    return (
        labels.union(
            _label_by_contraction(sized_edges.where("n_shards > 1"), keys, depth)
        )
        if any_oversized
        else labels
    )


def _label_by_contraction(
    edges: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    node_to_hub = checkpoint(
        edges.selectExpr(*keys, "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy(*keys, "node")
        .agg(
            expr(f"min_by(neighbour, (xxhash64({depth}, neighbour), neighbour)) AS hub")
        )
    ).hint("merge")
    contracted_edges = (
        edges.join(node_to_hub.toDF(*keys, "a", "hub_a"), [*keys, "a"])
        .join(node_to_hub.toDF(*keys, "b", "hub_b"), [*keys, "b"])
        .selectExpr(*keys, "hub_a AS a", "hub_b AS b")
    )
    hub_to_root = connected_components(contracted_edges, keys, depth + 1).toDF(
        *keys, "hub", "root"
    )
    node_to_root = node_to_hub.join(hub_to_root, [*keys, "hub"], "left").selectExpr(
        *keys, "node", "coalesce(root, hub) AS root"
    )
    node_to_root = checkpoint(node_to_root, as_table=True)
    root_to_component = node_to_root.groupBy(*keys, "root").agg(
        expr("min(node) AS component")
    )
    return attach(node_to_root, root_to_component, [*keys, "root"]).select(
        *keys, "node", "component"
    )
