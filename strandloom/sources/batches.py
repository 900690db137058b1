"""Append-only Parquet tables written in numbered batches that become visible only on commit.

Each batch attempt writes to its own directory and is committed by an empty marker file. Nothing is ever
overwritten, so a job that fails midway leaves earlier batches intact.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from strandloom.scaling.concurrency import run_concurrently
from strandloom.sources.folders import Folder, Location

_COMMITS_DIR = "_commits"


@dataclass
class Batch:
    """A single batch attempt and the `tables` written so far."""

    root: Folder
    name: str
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage."""
        location = (self.root / self.name / table_name).uri
        df.write.parquet(location)
        self.tables[table_name] = df.sparkSession.read.schema(df.schema).parquet(
            location
        )
        return self.tables[table_name]

    def commit(self) -> None:
        """Atomically make all tables in the batch visible."""
        self.root.filesystem.create_dir((self.root / _COMMITS_DIR).path)
        self.root.filesystem.open_output_stream(
            (self.root / _COMMITS_DIR / self.name).path
        ).close()


class BatchLog:
    """A log of the batches in one directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.root = Folder.at(location)

    def committed(self) -> dict[int, str]:
        """Return the directory name of each committed batch, keyed by batch ID in ascending order."""
        batch_names = sorted(
            entry.base_name for entry in (self.root / _COMMITS_DIR).entries()
        )
        return {int(name.split("-")[1]): name for name in batch_names}

    def begin(self, batch_id: int | None = None) -> Batch:
        """Start a batch with the given ID, defaulting to the next one."""
        batch_id = (
            max(self.committed(), default=-1) + 1 if batch_id is None else batch_id
        )
        return Batch(self.root, f"batch-{batch_id:010d}-{uuid.uuid4().hex[:12]}")

    def append(
        self, tables: dict[str, DataFrame], batch_id: int | None = None
    ) -> dict[str, DataFrame]:
        """Write and commit one batch, and return its tables read back from storage."""
        batch = self.begin(batch_id)
        run_concurrently(
            self.spark,
            *(lambda item=item: batch.write(*item) for item in tables.items()),
        )
        batch.commit()
        return batch.tables

    def latest(self, table_name: str) -> DataFrame | None:
        """Read the table from the latest committed batch. Return None if there is no batch or it lacks the table."""
        return self._read(table_name, list(self.committed().values())[-1:])

    def everything(
        self, table_name: str, batch_column: str | None = None
    ) -> DataFrame | None:
        """Read the table from all committed batches, optionally with a batch ID column. Return None if none has it."""
        df = self._read(table_name, list(self.committed().values()))
        if df is None or batch_column is None:
            return df
        batch_id = regexp_extract(
            "_metadata.file_path", r"batch-([0-9]+)-\w+/[^/]+/[^/]+\z", 1
        )
        return df.withColumn(batch_column, batch_id.cast("bigint"))

    def _read(self, table_name: str, batch_names: list[str]) -> DataFrame | None:
        locations = [
            (self.root / name / table_name).uri
            for name in batch_names
            if self.root.has(f"{name}/{table_name}")
        ]
        return self.spark.read.parquet(*locations) if locations else None
