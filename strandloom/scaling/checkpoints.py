"""Intermediate results that outlive executors, kept in the folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="strandloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique directory path accessible to all executors."""
    return f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, as_table: bool = False) -> DataFrame:
    """Eagerly materialize `rows` to reliable storage and truncate the lineage.

    Use `as_table` for DataFrames carried between loop iterations. A plain checkpoint inherits its plan's size
    estimate, and joins multiply estimates, so after about a dozen iterations the huge numbers stall the optimizer.
    """
    get_checkpoint_dir(rows.sparkSession)
    return _materialize_as_parquet(rows) if as_table else rows.checkpoint()


def checkpoint_compressed(rows: DataFrame) -> DataFrame:
    """Checkpoint per-read data as zstd Parquet, which compresses sequences better than a plain checkpoint."""
    return _materialize_as_parquet(rows, "zstd")


def checkpoint_with_aggregate(
    rows: DataFrame, aggregate: str = "count(*)", as_table: bool = False
) -> tuple[DataFrame, Any]:
    """Checkpoint `rows` and evaluate one SQL aggregate over them in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, expr(f"{aggregate} AS measure")), as_table
    )
    return checkpointed, observation.get["measure"]


def _materialize_as_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
