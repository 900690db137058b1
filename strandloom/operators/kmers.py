"""K-mer counting, and the reports and graphs derived from the counts.

Each group's sequences are partitioned into shards of bounded size, and k-mers are counted per shard. Groups with
multiple shards count super-k-mers (runs of k-mers that share a minimizer), which are shuffled by minimizer and summed
in steps of bounded fan-out. As a result, deeper sequencing adds shards, the cost per base stays at a few bits
regardless of genome size, and a high-frequency super-k-mer is shuffled only once per shard.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from strandloom.functions.sequences import (
    seq_length_sql,
    is_well_formed_read,
    decode_kmer,
    pack_sequences,
)
from strandloom.functions.sql import exprs, partition_by, union_all
from strandloom.kernels.kmers import (
    merge_kmer_counts,
    count_kmers,
    deal_counts,
    edge_endpoints,
    frequent_kmers,
    look_up_counts,
    match_solid_kmers,
    solid_edges,
)
from strandloom.operators.reads import distinct_contigs, distinct_sequences
from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.concurrency import run_concurrently
from strandloom.scaling.skew import (
    apply_per_shard,
    semi_join,
    stream_per_shard,
    with_shard_count,
)
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY, LONG_READ_KEY

COUNTING_K = 21
GRAPH_K = 31
# Minimum count for a k-mer to be solid, i.e. unlikely to come from a sequencing error.
SOLID_COUNT = 3
_COUNT_SCHEMA = "kmer bigint, n bigint"
_ENDPOINTS_SCHEMA = "src bigint, src_turned boolean, dst bigint, dst_turned boolean"
_COUNT_MESSAGE_SCHEMA = (
    "shard bigint, n_shards bigint, k bigint, kmers binary, tails binary, counts binary"
)


def reduce_kmer_counts(
    seqs: DataFrame,
    keys: Sequence[str],
    k: int,
    reducer: Callable[[np.ndarray, np.ndarray], dict[str, Any]],
    schema: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Count and reduce the canonical k-mers (k <= 32) in each group of distinct upper-case reads or contigs.

    `reducer` receives packed k-mers and their final counts, one shard of a group at a time, and returns columns
    matching the DDL `schema`. Partial counts are shuffled as packed arrays: most come from sequencing errors that
    `reducer` drops, and one row per k-mer would cost more than the counting itself.
    """
    single_shard_seqs, partial_counts = shard_sequences_and_counts(
        seqs.drop("qual"), keys, k, sized_like
    )
    reduced = apply_per_shard(
        single_shard_seqs,
        keys,
        lambda shard: reducer(*count_kmers(shard["seq"], k)),
        schema,
    )
    if partial_counts is None:
        return reduced
    return reduced.union(
        apply_per_shard(
            partial_counts,
            keys,
            lambda shard: reducer(*merge_kmer_counts(shard)),
            schema,
        )
    )


def shard_sequences_and_counts(
    seqs: DataFrame,
    keys: Sequence[str],
    k: int,
    sized_like: DataFrame | None = None,
    apart: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Return packed sequences for single-shard groups and partial k-mer counts for multi-shard groups, if any.

    Within a group, all partial counts of a k-mer have the same `shard`. Sequences that differ in the `apart` columns
    are counted separately.
    """
    weight = seq_length_sql(seqs if sized_like is None else sized_like)
    sized, max_shards = with_shard_count(
        seqs, keys, weight, limits.SHARD_BASES.of(seqs), sized_like
    )
    id_col = "read_id" if "read_id" in seqs.columns else "contig_id"
    shards = sized.selectExpr(
        f"* EXCEPT ({id_col})",
        f"pmod(xxhash64({', '.join([id_col, *apart])}), n_shards) AS shard",
    )
    if not max_shards:
        return pack_sequences(shards), None
    n_steps = next(
        n_steps
        for n_steps in count(1)
        if max(limits.FAN_OUT.of(seqs), 2) ** n_steps >= max_shards
    )
    partial_counts = pack_sequences(shards.where("n_shards > 1"))
    for step in range(n_steps):
        partition_counts = partial(deal_counts, k=k, step=step, n_steps=n_steps)
        partial_counts = apply_per_shard(
            partial_counts, [*keys, *apart], partition_counts, _COUNT_MESSAGE_SCHEMA
        )
    return pack_sequences(shards.where("n_shards = 1")), partial_counts


def kmer_counts(
    seqs: DataFrame,
    keys: Sequence[str],
    k: int = COUNTING_K,
    min_count: int = 1,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return each packed canonical `kmer` with count `n` >= `min_count`, per group of distinct upper-case sequences."""
    return reduce_kmer_counts(
        seqs,
        keys,
        k,
        partial(frequent_kmers, min_count=min_count),
        _COUNT_SCHEMA,
        sized_like,
    )


def merge_sharded_kmer_counts(
    partial_counts: DataFrame, keys: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Merge the partial counts from `shard_sequences_and_counts` into the output format of `kmer_counts`."""
    return apply_per_shard(
        partial_counts,
        keys,
        lambda shard: frequent_kmers(*merge_kmer_counts(shard), min_count),
        _COUNT_SCHEMA,
    )


def count_read_kmers(
    reads: DataFrame, k: int = COUNTING_K, min_count: int = 1
) -> DataFrame:
    """Deduplicate raw reads and compute `kmer_counts` per isolate."""
    return kmer_counts(
        distinct_sequences(reads), ISOLATE_KEY, k, min_count, sized_like=reads
    )


def kmer_spectrum(reads: DataFrame, k: int = COUNTING_K) -> DataFrame:
    """Return the number of distinct k-mers at each multiplicity, per isolate."""

    def histogram(_: np.ndarray, counts: np.ndarray) -> dict[str, Any]:
        return dict(zip(["multiplicity", "n"], np.unique(counts, return_counts=True)))

    histograms = reduce_kmer_counts(
        distinct_sequences(reads),
        ISOLATE_KEY,
        k,
        histogram,
        "multiplicity bigint, n bigint",
        reads,
    )
    return histograms.groupBy(*ISOLATE_KEY, "multiplicity").agg(
        expr("sum(n) AS n_kmers")
    )


def with_read_depth(
    contigs: DataFrame, reads: DataFrame, k: int = COUNTING_K
) -> DataFrame:
    """Add `depth` to numbered contigs: the median count of their k-mers in the isolate's distinct reads."""
    contig_key = [*ISOLATE_KEY, "contig_no"]
    seqs = union_all(
        contigs.select(*contig_key, "seq"), reads.select(*LONG_READ_KEY, "seq")
    )
    sharded_dfs = (
        df
        for df in shard_sequences_and_counts(seqs, ISOLATE_KEY, k, apart=["contig_no"])
        if df is not None
    )
    schema = "contig_no int, n bigint, n_positions bigint"
    histograms = union_all(
        *(
            apply_per_shard(df, ISOLATE_KEY, partial(look_up_counts, k=k), schema)
            for df in sharded_dfs
        )
    )
    depths = histograms.groupBy(*contig_key).agg(
        expr("percentile(n, 0.5, n_positions) AS depth")
    )
    return contigs.join(depths, contig_key, "left")


def read_set_concordance(short_reads: DataFrame, long_reads: DataFrame) -> DataFrame:
    """Check whether each isolate's short and long reads share most solid k-mers, as expected for the same organism."""
    short_seqs, long_seqs = run_concurrently(
        short_reads.sparkSession,
        lambda: _checkpoint_distinct_sequences(short_reads),
        lambda: _checkpoint_distinct_sequences(long_reads),
    )
    counts = _compare_kmer_sets(
        kmer_counts(short_seqs, ISOLATE_KEY, min_count=SOLID_COUNT).withColumnRenamed(
            "n", "in_short"
        ),
        kmer_counts(long_seqs, ISOLATE_KEY, min_count=SOLID_COUNT).withColumnRenamed(
            "n", "in_long"
        ),
        "count(in_short) AS short_kmers",
        "count(in_long) AS long_kmers",
        "count(in_short, in_long) AS shared_kmers",
    )
    return (
        _common_isolates(short_seqs, long_seqs)
        .join(counts, ISOLATE_KEY, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(shared_kmers, least(short_kmers, long_kmers)) AS containment",
        )
        .selectExpr(
            "*",
            "nvl2(containment, if(containment >= 0.5, 'match', 'mismatch'), 'unknown') AS verdict",
        )
    )


def assembly_kmer_accuracy(
    assemblies: DataFrame, short_reads: DataFrame, version_col: str | None = None
) -> DataFrame:
    """Estimate each assembly's base error rate and completeness from the k-mers it shares with its reads.

    K-mers are compared within the shards that count them. `version_col` names a non-null string column that
    distinguishes multiple assemblies of an isolate. Each version gets its own row, and the reads are counted only once.
    """
    versioned = assemblies.select(
        *CONTIG_KEY,
        "seq",
        (col(version_col) if version_col else lit("")).alias("version"),
    )
    contigs = checkpoint(distinct_contigs(versioned, "version"))
    reads = semi_join(short_reads, contigs, ISOLATE_KEY)
    seqs = union_all(
        pack_sequences(
            contigs.selectExpr(
                *ISOLATE_KEY, "string(contig_id) AS read_id", "version", "seq"
            )
        ),
        distinct_sequences(reads, pack=True).selectExpr(
            *ISOLATE_KEY, "string(read_id) AS read_id", "seq"
        ),
    )
    raw_seqs = union_all(
        contigs.select(*ISOLATE_KEY, "seq"), reads.select(*ISOLATE_KEY, "seq")
    )
    sharded_dfs = (
        df
        for df in shard_sequences_and_counts(
            seqs, ISOLATE_KEY, COUNTING_K, raw_seqs, ["version"]
        )
        if df is not None
    )
    match_kmers = partial(match_solid_kmers, k=COUNTING_K, min_count=SOLID_COUNT)
    schema = "version string, positions bigint, unsupported bigint, solid bigint"
    match_counts = (
        apply_per_shard(df, ISOLATE_KEY, match_kmers, schema) for df in sharded_dfs
    )
    agg_exprs = [
        "sum(positions) AS assembly_kmers",
        "sum(unsupported) AS unsupported_kmers",
        "sum(solid) AS solid",
    ]
    accuracy = (
        union_all(contigs.select(*ISOLATE_KEY, "version"), *match_counts)
        .groupBy(*ISOLATE_KEY, "version")
        .agg(*exprs(*agg_exprs))
        .selectExpr(
            "*",
            f"max(nvl2(version, NULL, solid)) OVER ({partition_by(*ISOLATE_KEY)}) AS solid_kmers",
        )
        .where("version IS NOT NULL")
        .join(
            reads.where(is_well_formed_read()).select(*ISOLATE_KEY).distinct(),
            ISOLATE_KEY,
        )
        .fillna(0)
        .selectExpr(
            "* EXCEPT (solid)",
            f"1 - pow(1 - try_divide(unsupported_kmers, assembly_kmers), 1 / {COUNTING_K}) AS error_rate",
            "try_divide(solid, solid_kmers) AS completeness",
        )
    )
    return (
        accuracy.withColumnRenamed("version", version_col)
        if version_col
        else accuracy.drop("version")
    )


def kmer_graph(
    reads: DataFrame, k: int = GRAPH_K, min_count: int = SOLID_COUNT
) -> DataFrame:
    """Return the read-supported edges between each isolate's solid canonical k-mers (k odd, at most 31).

    For single-shard isolates, edges are matched to nodes within the shard. Only larger isolates require joins.
    """
    seqs = checkpoint(pack_sequences(distinct_sequences(reads).drop("mate")))
    single_shard_seqs, partial_node_counts = shard_sequences_and_counts(
        seqs, ISOLATE_KEY, k
    )
    schema = (
        f"{_ENDPOINTS_SCHEMA}, edge_count bigint, src_count bigint, dst_count bigint"
    )
    graph = stream_per_shard(
        single_shard_seqs,
        ISOLATE_KEY,
        partial(solid_edges, k=k, min_count=min_count),
        schema,
    )
    if partial_node_counts is not None:
        nodes = checkpoint(
            merge_sharded_kmer_counts(partial_node_counts, ISOLATE_KEY, min_count)
        )
        _, partial_edge_counts = shard_sequences_and_counts(seqs, ISOLATE_KEY, k + 1)
        graph = graph.unionByName(
            _filter_edges_by_nodes(
                nodes, merge_sharded_kmer_counts(partial_edge_counts, ISOLATE_KEY), k
            )
        )
    return graph.select(
        *ISOLATE_KEY,
        decode_kmer("src", k).alias("src"),
        expr("if(src_turned, '-', '+') AS src_strand"),
        decode_kmer("dst", k).alias("dst"),
        expr("if(dst_turned, '-', '+') AS dst_strand"),
        "edge_count",
        "src_count",
        "dst_count",
    )


def _filter_edges_by_nodes(nodes: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    def get_endpoints(kmers: pa.Array) -> pa.Array:
        return edge_endpoints(kmers.to_numpy(), k)

    graph = edges.withColumn(
        "ends", arrow_udf(get_endpoints, _ENDPOINTS_SCHEMA)("kmer")
    ).selectExpr(*ISOLATE_KEY, "ends.*", "n AS edge_count")
    for endpoint in ["src", "dst"]:
        graph = graph.join(
            nodes.toDF(*ISOLATE_KEY, endpoint, f"{endpoint}_count").hint("merge"),
            [*ISOLATE_KEY, endpoint],
        )
    return graph


def _checkpoint_distinct_sequences(reads: DataFrame) -> DataFrame:
    return checkpoint(distinct_sequences(reads))


def _compare_kmer_sets(left: DataFrame, right: DataFrame, *agg_exprs: str) -> DataFrame:
    return (
        left.join(right, [*ISOLATE_KEY, "kmer"], "full")
        .groupBy(*ISOLATE_KEY)
        .agg(*exprs(*agg_exprs))
    )


def _common_isolates(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.select(*ISOLATE_KEY)
        .distinct()
        .join(right.select(*ISOLATE_KEY).distinct(), ISOLATE_KEY)
    )
