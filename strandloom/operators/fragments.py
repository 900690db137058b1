"""Shard sequences for pairwise k-mer comparison within a group.

All occurrences of a k-mer must be processed by the same task. To avoid shuffling one row per k-mer, sequences
are split into runs of k-mers whose minimizers map to the same shard (Deorowicz et al. 2015). The shard count
scales with group size, and groups that fit in a single shard are not split.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline

from strandloom.kernels.fragments import count_shared_kmers, split_into_fragments
from strandloom.kernels.ragged import iter_batch_chunks
from strandloom.scaling import limits
from strandloom.scaling.skew import apply_per_shard, with_shard_count


def shard_by_kmer(members: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Explode the `seq` of each `member` into rows of `shard`, `offset` and `fragment`, preserving other columns."""

    def split_sequences(padded: pa.Array, n_shards: pa.Array) -> pa.Array:
        chunks = iter_batch_chunks(
            pa.record_batch({"padded": padded, "n_shards": n_shards})
        )
        return pa.concat_arrays(
            [split_into_fragments(*chunk.columns, k) for chunk in chunks]
        )

    passthrough_columns = [name for name in members.columns if name != "seq"]
    members = members.where(f"octet_length(seq) >= {k}")
    with_n_shards, any_oversized = with_shard_count(
        members, keys, "octet_length(seq)", limits.SHARD_BASES.of(members)
    )
    padded = with_n_shards.selectExpr("*", "'N' || seq || 'N' AS fragment")
    unsplit = padded.where("n_shards = 1").selectExpr(
        *passthrough_columns, "0 AS shard", "0 AS offset", "fragment"
    )
    if not any_oversized:
        return unsplit
    split_udf = arrow_udf(
        split_sequences, "array<struct<shard: int, offset: int, fragment: string>>"
    )
    return unsplit.union(
        padded.where("n_shards > 1").select(
            *passthrough_columns, inline(split_udf("fragment", "n_shards"))
        )
    )


def shared_kmer_counts(members: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Count the shared k-mers (`n_shared`) for each `member` and `partner` pair, including self-pairs.

    Pairs with no shared k-mers are never generated.
    """
    schema = "member string, partner string, n_shared bigint"
    shard_counts = apply_per_shard(
        shard_by_kmer(members, keys, k), keys, partial(count_shared_kmers, k=k), schema
    )
    return shard_counts.groupBy(*keys, "member", "partner").agg(
        expr("sum(n_shared) AS n_shared")
    )
