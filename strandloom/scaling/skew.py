"""Skew-tolerant joins, grouped operations and cumulative sums for data with hot keys."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate

ShardKernel = Callable[[pa.Table], Mapping[str, Any]]
StreamingKernel = Callable[[pa.Table], Iterable[Mapping[str, Any]]]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition with an explicit partition count, so AQE does not over-coalesce compute-heavy work."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


class SizedDataFrame(NamedTuple):
    """A checkpointed DataFrame and its estimated size, for lookup tables that are joined more than once."""

    rows: DataFrame
    n_bytes: int


def measure(facts: DataFrame) -> SizedDataFrame:
    """Checkpoint `facts` and estimate its size in bytes from its JSON serialization."""
    return SizedDataFrame(
        *checkpoint_with_aggregate(
            facts, "zeroifnull(sum(octet_length(to_json(struct(*)))))"
        )
    )


def attach(
    rows: DataFrame,
    facts: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may have hot keys, to the lookup table `facts`, which has few rows per key.

    Uses a broadcast join if `facts` is small enough. Otherwise salts the hot keys and replicates only their
    lookup rows across the salts. `how` must be inner or one of the left join types.
    """
    facts, n_bytes = facts if isinstance(facts, SizedDataFrame) else measure(facts)
    if n_bytes <= limits.BROADCAST_BYTES.of(rows):
        return rows.join(broadcast(facts), list(keys), how)
    return _salted_join(rows, facts, list(keys), how)


def semi_join(
    rows: DataFrame, keys_df: DataFrame | SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key appears in `keys_df`."""
    return attach(
        rows,
        (
            keys_df
            if isinstance(keys_df, SizedDataFrame)
            else keys_df.select(*keys).distinct()
        ),
        keys,
        "left_semi",
    )


def with_shard_count(
    rows: DataFrame,
    keys: Sequence[str],
    weight_expr: str,
    shard_capacity: int,
    proxy_df: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Add `n_shards`, the number of shards of `shard_capacity` needed for each group's total `weight_expr`.

    Also returns the maximum shard count, or 0 if no group is split. If given, `proxy_df` is aggregated instead of
    `rows`. It should be cheaper to compute and must have at least the same total weight in every group.
    """
    sizing_df = rows if proxy_df is None else proxy_df
    oversized_df, max_shards = checkpoint_with_aggregate(
        _find_oversized_groups(sizing_df, keys, weight_expr, shard_capacity),
        "max(n_shards)",
    )
    if not max_shards:
        return rows.withColumn("n_shards", lit(1)), 0
    return attach(rows, oversized_df, keys, "left").fillna(1, "n_shards"), max_shards


def with_row_shard_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, int]:
    """Apply `with_shard_count` by row count, skipping the aggregation if all `n_rows` fit in one shard."""
    shard_capacity = limits.SHARD_ROWS.of(rows)
    if n_rows <= shard_capacity:
        return rows.withColumn("n_shards", lit(1)), 0
    return with_shard_count(rows, keys, "1", shard_capacity)


def apply_per_shard(
    rows: DataFrame, keys: Sequence[str], kernel: ShardKernel, columns: str
) -> DataFrame:
    """Apply `kernel` to each (`keys`, `shard`) group. The output has `keys` plus the DDL schema `columns`."""
    return stream_per_shard(rows, keys, lambda shard: [kernel(shard)], columns)


def stream_per_shard(
    rows: DataFrame, keys: Sequence[str], kernel: StreamingKernel, columns: str
) -> DataFrame:
    """Like `apply_per_shard`, for a kernel that yields output batches. Only one is held in memory at a time."""
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(columns)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        for result in map(pa.table, kernel(shard)):
            key_arrays = [pa.repeat(shard[key][0], len(result)) for key in keys]
            value_arrays = result.select(arrow_schema.names[len(keys) :]).columns
            yield from pa.table(
                [*key_arrays, *value_arrays], schema=arrow_schema
            ).to_batches()

    # Grouping is sort-based, and sorting is much faster with a numeric leading key than with a string.
    group_cols = ["_hash", *keys, "shard"]
    hashed_df = rows.selectExpr("*", f"xxhash64({', '.join(group_cols[1:])}) AS _hash")
    return (
        spread(hashed_df, "_hash")
        .groupBy(*group_cols)
        .applyInArrow(apply_kernel, schema)
    )


def with_exclusive_cumsum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the group's preceding rows. `order_by` must have no ties."""
    rows, n_rows = checkpoint_with_aggregate(rows)
    if n_rows <= limits.SORTED_ROWS.of(rows):
        return rows.withColumn(output_col, _exclusive_cumsum(value, keys, order_by))
    return with_exclusive_cumsum_by_ranges(rows, keys, order_by, value, output_col)


def with_exclusive_cumsum_by_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column | str,
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Like `with_exclusive_cumsum`, for groups of any size. `rows` is scanned twice, so it should be cheap to compute.

    The input is range-partitioned and each partition is summed independently. Only a partition's first group can
    start in an earlier partition, so at most one offset per partition is broadcast.
    """
    range_keys = [*keys, "_range"]
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *range_keys, _exclusive_cumsum("_sum", keys, ["_range"]).alias("_carried")
        )
        .where("_carried != 0")
    )
    return (
        partitioned_df.join(broadcast(offsets_df), range_keys, "left")
        .withColumn(
            output_col,
            zeroifnull("_carried") + _exclusive_cumsum(value, range_keys, order_by),
        )
        .drop("_range", "_carried")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    first: int = 1,
) -> DataFrame:
    """Add a row number within each group, starting at `first`. Scales to groups of any size."""
    return with_exclusive_cumsum(rows, keys, order_by, lit(1), output_col).withColumn(
        output_col, expr(f"{output_col} + {first}")
    )


def _exclusive_cumsum(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value).over(preceding_window))


def _salted_join(
    rows: DataFrame, facts: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Fewer than `n_partitions` keys can exceed the average partition size, which bounds this broadcast.
    # All other keys are still joined, using a single salt value.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = _find_oversized_groups(
        rows, keys, "1", limits.SORTED_ROWS.of(rows)
    ).toDF(*keys, "_salts")
    hot_keys_df = broadcast(
        checkpoint(hot_keys_df.orderBy(desc("_salts")).limit(n_partitions))
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, keys, "left")
            .fillna(1, "_salts")
            .withColumn("_salt", expr(salt_expr))
            .drop("_salts")
        )

    replicated_df = with_salt(facts, "explode(sequence(0, _salts - 1))").hint("merge")
    return (
        with_salt(rows, "spark_partition_id() % _salts")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], weight_expr: str, shard_capacity: int
) -> DataFrame:
    shard_count = expr(f"int(ceil(sum({weight_expr}) / {shard_capacity})) AS n_shards")
    return rows.groupBy(*keys).agg(shard_count).where("n_shards > 1")
