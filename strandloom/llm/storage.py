"""Helpers for materializing intermediate tables in the shared checkpoint directory and limiting output file counts.

The session's shuffle partition count is sized for the text data. Narrow tables (ids, hashes and counts, with no text)
are far smaller and would otherwise be written as one tiny file per partition, where creating each file costs more
than writing its data.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate
from strandloom.scaling.skew import with_exclusive_cumsum_by_ranges

_PARTITIONS_PER_FILE, _CORES_PER_FILE = 64, 4


def compact_partitions(narrow: DataFrame) -> DataFrame:
    """Rebalance a narrow table to a partition count that suits its size, without reducing upstream parallelism.

    Rows are distributed evenly over a few partitions, which adaptive query execution (AQE) then splits by measured
    size down to `spark.sql.adaptive.advisoryPartitionSizeInBytes`. A larger table gets more tasks, not larger ones.
    """
    spark = narrow.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    return narrow.hint(
        "rebalance",
        max(n_partitions // _PARTITIONS_PER_FILE, n_cores // _CORES_PER_FILE, 2),
    )


def coalesce_to_input_files(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Coalesce a result with text to the input file count of `docs` or the core count, whichever is larger.

    This does not shuffle. If `docs` has no input files, the result is returned unchanged.
    """
    n_files = len(docs.inputFiles())
    return (
        result.coalesce(max(n_files, docs.sparkSession.sparkContext.defaultParallelism))
        if n_files
        else result
    )


def stored(narrow: DataFrame) -> DataFrame:
    """Materialize a narrow table in the shared checkpoint directory and read it back."""
    return checkpoint(compact_partitions(narrow), as_table=True)


def materialize_with_aggregate(
    narrow: DataFrame, aggregate: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize a narrow table like `stored`, computing one SQL aggregate over its rows in the same pass."""
    return checkpoint_with_aggregate(
        compact_partitions(narrow), aggregate, as_table=True
    )


def with_exclusive_prefix_sum(
    narrow: DataFrame,
    order_by: Sequence[Column | str],
    value: Column | str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over all preceding rows, using a range-partitioned sort.

    `narrow` is scanned twice, so it should be materialized first.
    """
    return with_exclusive_cumsum_by_ranges(
        narrow, within, order_by, value, output_col, stored
    )


def with_rank(
    narrow: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number using `with_exclusive_prefix_sum`."""
    return with_exclusive_prefix_sum(narrow, order_by, lit(1), output_col)
