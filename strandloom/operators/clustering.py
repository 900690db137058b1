"""Cluster each isolate's draft contigs by replicon.

Contigs with identical sequences are deduplicated before comparison. Only one representative (`first_twin`) is
compared with other contigs, so duplicates do not increase the number of pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from strandloom.functions.sql import exprs
from strandloom.operators.fragments import shared_kmer_counts
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.components import connected_components
from strandloom.scaling.skew import attach
from strandloom.schemas import CLUSTER_KEY, CONTIG_KEY, ISOLATE_KEY

DRAFT_K = 51
# Distances are compared as integer millionths or exact fractions so that rounding cannot affect linkage.
MILLION = 1_000_000
MAX_DISTANCE = 200_000


def find_duplicate_contigs(contigs: DataFrame, k: int = DRAFT_K) -> DataFrame:
    """Add the representative id (`first_twin`) and size (`n_twins`) of each contig's duplicate group.

    The size includes the contig itself. A contig without k-mers is at distance 1 even from identical
    sequences, so it is never treated as a duplicate.
    """
    hashed = contigs.selectExpr(
        "*", f"if(seq RLIKE '[ACGT]{{{k}}}', sha2(seq, 256), NULL) AS digest"
    )
    duplicate_groups = (
        hashed.groupBy(*ISOLATE_KEY, "digest")
        .agg(*exprs("min(contig_id) AS first_twin", "count(*) AS n_twins"))
        .where("n_twins > 1")
    )
    return attach(
        hashed, duplicate_groups, [*ISOLATE_KEY, "digest"], "left"
    ).selectExpr(
        *contigs.columns,
        "coalesce(first_twin, contig_id) AS first_twin",
        "coalesce(n_twins, 1) AS n_twins",
    )


def contig_overlaps(contigs: DataFrame, k: int = DRAFT_K) -> DataFrame:
    """Return every ordered pair of representative contigs that share k-mers, including self-pairs.

    `shared_kmers` counts the k-mers in common. `kmers_a` and `kmers_b` count the k-mers of each contig.
    """
    representatives = contigs.where("contig_id = first_twin")
    members = representatives.selectExpr(*ISOLATE_KEY, "contig_id AS member", "seq")
    kmer_count_sql = "max(if(member = partner, n_shared, NULL)) OVER (PARTITION BY {}, library_id, sample)"
    return shared_kmer_counts(members, ISOLATE_KEY, k).selectExpr(
        *ISOLATE_KEY,
        "member AS contig_a",
        "partner AS contig_b",
        "n_shared AS shared_kmers",
        f"{kmer_count_sql.format('member')} AS kmers_a",
        f"{kmer_count_sql.format('partner')} AS kmers_b",
    )


def with_distances(overlaps: DataFrame) -> DataFrame:
    """Add the fraction of `contig_a` k-mers missing from `contig_b`, and its maximum over both directions."""
    return overlaps.selectExpr(
        "* EXCEPT (kmers_a, kmers_b)",
        "1 - shared_kmers / kmers_a AS distance",
        "1 - shared_kmers / greatest(kmers_a, kmers_b) AS symmetric_distance",
    )


def contig_distances(contigs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return distances for all ordered pairs of different contigs that share k-mers, including duplicates."""
    pairs = with_distances(overlaps).withColumnsRenamed(
        {"contig_a": "a", "contig_b": "b"}
    )
    for side in "ab":
        id_mapping = contigs.selectExpr(
            *ISOLATE_KEY, f"first_twin AS {side}", f"contig_id AS contig_{side}"
        )
        pairs = pairs.join(id_mapping, [*ISOLATE_KEY, side])
    metric_columns = ["shared_kmers", "distance", "symmetric_distance"]
    return pairs.where("contig_a != contig_b").select(
        *ISOLATE_KEY, "contig_a", "contig_b", *metric_columns
    )


def single_linkage(
    contigs: DataFrame, overlaps: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Assign a `cluster_id` by single-linkage clustering with a threshold of `max_distance` millionths."""
    links = overlaps.where(
        _within_distance_sql("greatest(kmers_a, kmers_b)", max_distance)
    ).where("contig_a < contig_b")
    edges = links.selectExpr(*ISOLATE_KEY, "contig_a AS a", "contig_b AS b")
    return relabel_clusters(
        contigs.selectExpr("*", "first_twin AS cluster_id"),
        connected_components(edges, ISOLATE_KEY),
    )


def relabel_clusters(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each `cluster_id` that matches a `node` in `labels` with that node's `component`."""
    return (
        members.join(
            labels.selectExpr(*ISOLATE_KEY, "node AS cluster_id", "component"),
            CLUSTER_KEY,
            "left",
        )
        .withColumn("cluster_id", coalesce("component", "cluster_id"))
        .drop("component")
    )


def with_cluster_size(members: DataFrame) -> DataFrame:
    """Add `cluster_size`, the number of contigs in each contig's cluster."""
    return attach(
        members,
        members.groupBy(*CLUSTER_KEY).agg(expr("count(*) AS cluster_size")),
        CLUSTER_KEY,
    )


def qc_clusters(
    members: DataFrame, overlaps: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Flag clusters as failing QC if they have low draft support or are contained in a better-supported cluster."""
    per_draft = members.groupBy(*CLUSTER_KEY, "assembler", "subset").agg(
        *exprs("count(*) AS n_contigs", "max(cluster_weight) AS weight")
    )
    clusters = checkpoint(
        per_draft.groupBy(*CLUSTER_KEY).agg(
            *exprs("sum(n_contigs) AS n_contigs", "sum(weight) AS support")
        )
    )
    draft_counts = members.groupBy(*ISOLATE_KEY).agg(
        expr("count(DISTINCT assembler, subset) AS isolate_drafts")
    )
    contained_counts = (
        _join_pair_attributes(
            overlaps.where(_within_distance_sql("kmers_a", max_distance)),
            members.join(clusters, CLUSTER_KEY),
            "support",
        )
        .where("b.support > a.support")
        .select(*ISOLATE_KEY, "a.cluster_id", "a.n_twins", "contig_a")
        .distinct()
        .groupBy(*CLUSTER_KEY)
        .agg(expr("sum(n_twins) AS n_contained"))
    )
    fail_reason_sql = """CASE WHEN support < 2 OR 4 * support < isolate_drafts THEN 'low_support'
                     WHEN 2 * n_contained > n_contigs THEN 'contained' END"""
    qc_exprs = [
        f"{fail_reason_sql} IS NULL AS qc_pass",
        f"{fail_reason_sql} AS fail_reason",
    ]
    return (
        clusters.join(draft_counts, ISOLATE_KEY)
        .join(contained_counts, CLUSTER_KEY, "left")
        .selectExpr(*CLUSTER_KEY, "n_contigs", "isolate_drafts", "support", *qc_exprs)
    )


def intra_cluster_distances(members: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Aggregate each cluster's contig pairs that share k-mers: count, max (`widest`) and total (`summed`) distance."""
    pair_count_sql = "if(contig_a = contig_b, a.n_twins * (a.n_twins - 1) div 2, a.n_twins * b.n_twins)"
    return (
        _join_pair_attributes(
            with_distances(overlaps).where("contig_a <= contig_b"), members
        )
        .where("a.cluster_id = b.cluster_id")
        .groupBy(*ISOLATE_KEY, "a.cluster_id")
        .agg(
            *exprs(
                f"sum({pair_count_sql}) AS n_sharing",
                "max(symmetric_distance) AS widest",
                # Sum as decimals, because floating-point rounding would depend on row order.
                f"sum(cast({pair_count_sql} * symmetric_distance AS decimal(26, 14))) AS summed",
            )
        )
    )


def _join_pair_attributes(
    overlaps: DataFrame, members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add structs `a` and `b` with the `cluster_id`, `n_twins` and `extra_columns` of each contig in the pair."""
    attributes = members.select(
        *CONTIG_KEY, struct("cluster_id", "n_twins", *extra_columns)
    )
    for side in "ab":
        overlaps = overlaps.join(
            attributes.toDF(*ISOLATE_KEY, f"contig_{side}", side),
            [*ISOLATE_KEY, f"contig_{side}"],
        )
    return overlaps


def _within_distance_sql(kmer_count_sql: str, max_distance: int) -> str:
    return f"({kmer_count_sql} - shared_kmers) * {MILLION} <= {kmer_count_sql} * {max_distance}"
