"""Read input tables with their declared schemas. Each table is one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = 1000,
) -> DataFrame:
    """Read the table as a stream that picks up newly added Parquet files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")
