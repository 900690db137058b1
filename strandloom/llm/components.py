"""Distributed connected components, computed without loading the whole graph into any one task or process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from strandloom.llm.storage import stored, materialize_with_aggregate


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one label to all `component` values in `members` that are connected by `edges` (columns `a` and `b`).

    Each iteration contracts every node into its neighbour with the lowest hash, which removes a constant fraction
    of the nodes of any graph, including long chains. The neighbours of a high-degree node are partially aggregated
    before the shuffle.
    """
    mappings = []
    edges, n_edges = materialize_with_aggregate(edges)
    while n_edges:
        parents = stored(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(
                expr(f"min_by(neighbour, xxhash64({len(mappings)}, neighbour)) AS hub")
            )
        )
        mappings.append(parents)
        contracted = (
            edges.join(parents.toDF("a", "hub_a"), "a")
            .join(parents.toDF("b", "hub_b"), "b")
            .where("hub_a != hub_b")
            .selectExpr("least(hub_a, hub_b) AS a", "greatest(hub_a, hub_b) AS b")
        )
        edges, n_edges = materialize_with_aggregate(contracted.distinct())
    if not mappings:
        return members
    roots = mappings.pop()
    for parents in reversed(mappings):
        roots = _remap_labels(parents, "hub", roots)
    return stored(_remap_labels(members, "component", roots))


def _remap_labels(df: DataFrame, label_col: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(label_col, "moved_to"), label_col, "left")
    return joined.withColumn(label_col, coalesce("moved_to", label_col)).select(
        *df.columns
    )
