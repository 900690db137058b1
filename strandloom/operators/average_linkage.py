"""Average-linkage clustering of contigs.

An edge between clusters `a` < `b`, with `size_a` and `size_b` contigs, stores `similarity` summed over their contig
pairs. A pair's similarity is one million minus its distance in parts per million. Pairs with no shared k-mers
contribute zero and need no edge.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandloom.functions.sql import exprs
from strandloom.kernels.graphs import merge_by_average
from strandloom.operators.clustering import MAX_DISTANCE, MILLION, relabel_clusters
from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate
from strandloom.scaling.components import connected_components
from strandloom.scaling.skew import apply_per_shard, attach, with_row_shard_count
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY

_GROUP_KEY = [*ISOLATE_KEY, "group"]


def average_linkage(
    contigs: DataFrame, overlaps: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Assign each contig a `cluster_id` by merging the closest clusters while their mean distance is within the limit.

    Merges never cross single-linkage groups, so each group is clustered independently in one task. While any group
    is too large for that, distributed iterations batch the merges that the sequential algorithm is guaranteed to make.
    """
    min_similarity = MILLION - max_distance
    within_threshold = f"similarity >= {min_similarity} * size_a * size_b"
    members = checkpoint(
        contigs.selectExpr(*CONTIG_KEY, "n_twins", "first_twin AS cluster_id")
    )
    edges = checkpoint(_build_initial_edges(members, overlaps))
    while True:
        groups = checkpoint(
            connected_components(edges.where(within_threshold), ISOLATE_KEY)
        )
        edges = edges.join(groups.toDF(*ISOLATE_KEY, "a", "group"), [*ISOLATE_KEY, "a"])
        edges, n_edges = checkpoint_with_aggregate(
            edges.join(groups.toDF(*ISOLATE_KEY, "b", "group"), [*_GROUP_KEY, "b"])
        )
        _, any_oversized = with_row_shard_count(edges, _GROUP_KEY, n_edges)
        if not any_oversized:
            break
        merges = checkpoint(_find_guaranteed_merges(edges.where(within_threshold)))
        members = checkpoint(relabel_clusters(members, merges), as_table=True)
        edges = checkpoint(_contract_edges(edges, merges), as_table=True)
    merge_clusters = partial(merge_by_average, min_similarity=min_similarity)
    labels = apply_per_shard(
        edges.selectExpr("*", "0 AS shard"),
        _GROUP_KEY,
        merge_clusters,
        "node string, component string",
    )
    return checkpoint(relabel_clusters(members, labels).drop("n_twins"))


def _build_initial_edges(members: DataFrame, overlaps: DataFrame) -> DataFrame:
    max_kmers = "greatest(kmers_a, kmers_b)"
    pair_similarity = (
        f"{MILLION} - ({max_kmers} - shared_kmers) * {MILLION} div {max_kmers} AS each"
    )
    edges = overlaps.where("contig_a < contig_b").selectExpr(
        *ISOLATE_KEY, "contig_a AS a", "contig_b AS b", pair_similarity
    )
    for endpoint in "ab":
        edges = edges.join(
            members.select(*CONTIG_KEY, "n_twins").toDF(
                *ISOLATE_KEY, endpoint, f"size_{endpoint}"
            ),
            [*ISOLATE_KEY, endpoint],
        )
    return edges.selectExpr("* EXCEPT (each)", "each * size_a * size_b AS similarity")


def _find_guaranteed_merges(candidate_edges: DataFrame) -> DataFrame:
    """Return the clusters (`node`) guaranteed to merge, with the id (`component`) and `size` of the merged cluster.

    A whole group merges if its clusters form a clique in `candidate_edges`. Otherwise, only mutual nearest
    neighbours merge.
    """
    # Compare means by long division: with these denominators, unequal means differ within the 29 decimal places kept.
    n_pairs = "(size_a * size_b)"
    scaled_remainder = "similarity % (size_a * size_b) * 1000000000000000BD"
    mean_sort_key = f"""struct(-(similarity div {n_pairs}), -({scaled_remainder} div {n_pairs}),
                      -({scaled_remainder} % {n_pairs} * 100000000000000BD div {n_pairs}))"""
    nodes = checkpoint(
        candidate_edges.selectExpr(
            "*", "stack(2, a, size_a, b, size_b) AS (node, own_size)"
        )
        .groupBy(*_GROUP_KEY, "node", "own_size")
        .agg(
            *exprs(
                "count(*) AS n_close",
                f"min_by(struct(a, b), struct({mean_sort_key}, a, b)) AS nearest",
            )
        )
    )
    clique_flags = nodes.groupBy(*_GROUP_KEY).agg(
        expr("min(n_close) = count(*) - 1 AS is_complete")
    )
    proposals = attach(nodes, clique_flags, _GROUP_KEY).selectExpr(
        "*", "if(is_complete, struct(group AS a, group AS b), nearest) AS proposal"
    )
    accepted = (
        proposals.groupBy(*ISOLATE_KEY, "proposal")
        .agg(
            *exprs(
                "min(node) AS component",
                "sum(own_size) AS size",
                "count(*) AS n_agreed",
            )
        )
        .where("n_agreed > 1")
    )
    return attach(proposals, accepted, [*ISOLATE_KEY, "proposal"]).select(
        *ISOLATE_KEY, "node", "component", "size"
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply `merges` to the edge endpoints, dropping self-loops and summing parallel edges."""
    for endpoint in "ab":
        edges = edges.join(
            merges.withColumnRenamed("node", endpoint), [*ISOLATE_KEY, endpoint], "left"
        ).selectExpr(
            f"* EXCEPT ({endpoint}, component, size)",
            f"struct(coalesce(component, {endpoint}) AS name, coalesce(size, size_{endpoint}) AS size) AS {endpoint}",
        )
    return (
        edges.where("a != b")
        .groupBy(*ISOLATE_KEY, *exprs("least(a, b) AS x", "greatest(a, b) AS y"))
        .agg(expr("sum(similarity) AS similarity"))
        .selectExpr(
            *ISOLATE_KEY,
            "x.name AS a",
            "y.name AS b",
            "similarity",
            "x.size AS size_a",
            "y.size AS size_b",
        )
    )
