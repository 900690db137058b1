"""General-purpose DataFrame and Spark SQL helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in `agg`, which has no `selectExpr` equivalent."""
    return [expr(expression) for expression in expressions]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def partition_by(*keys: str) -> str:
    """Build a window PARTITION BY clause on `keys`, hash first because Spark sorts numbers far faster than strings."""
    return f"PARTITION BY xxhash64({', '.join(keys)}), {', '.join(keys)}"
