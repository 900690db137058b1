"""The documents table schema and reader, plus helpers that add result columns without name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `<data_dir>/documents.parquet`."""
    return spark.read.schema(SCHEMA).parquet(f"{data_dir}/documents.parquet")


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, evaluating it only once."""
    temp_col = unique_column_name(docs, "_result")
    nested = docs.withColumn(temp_col, struct)
    return nested.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def left_join_lookup(docs: DataFrame, lookup: DataFrame, **keys: Column) -> DataFrame:
    """Left join `docs` to `lookup`, which must be unique on `keys`. Unmatched documents get nulls.

    Each key maps a column name in `lookup` to the matching expression on `docs`. The join is null-safe. Only the
    columns of `docs` that are used downstream are shuffled, and adaptive query execution splits skewed keys if
    `lookup` is materialized.
    """
    key_col = unique_column_name(docs, "_key")
    values_col = unique_column_name(docs, "_facts")
    keyed_docs = docs.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in keys.items()))
    )
    value_names = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.select(
        F.struct(*keys).alias(key_col), F.struct(*value_names).alias(values_col)
    )
    return with_struct_fields(
        keyed_docs.join(keyed_lookup, key_col, "left"), col(values_col)
    ).drop(key_col, values_col)
