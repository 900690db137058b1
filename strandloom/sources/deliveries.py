"""Sources of text files awaiting ingestion, backed by either a directory or the `inbox_files` table."""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandloom.scaling.skew import spread
from strandloom.sources.chunks import stat_files, read_chunks
from strandloom.sources.folders import Location, list_files
from strandloom.sources.tables import read_table

_SINGLE_CHUNK_EXPRS = ["path", "0L AS first_line", "content"]


class Delivery(Protocol):
    """A source of text files, identified by paths relative to the project directory.

    Files are returned as unordered, line-aligned chunks with columns `path`, `first_line` and `content`.
    """

    def matching(self, pattern: str, whole: bool = False) -> DataFrame:
        """Read files whose path matches a regex, split on CSV record boundaries, or one chunk per file if `whole`."""

    def named(self, paths_df: DataFrame, lines_per_record: int) -> DataFrame:
        """Read the files listed in `paths_df`, split only on record boundaries."""

    def versions(self, paths_df: DataFrame) -> DataFrame:
        """Return each `path` that exists, with a numeric `version` that changes whenever the file does."""


@dataclass(frozen=True)
class TableDelivery:
    """A `Delivery` backed by a table of `path` and uncompressed `content`. Each file is a single chunk."""

    inbox: DataFrame

    def matching(self, pattern: str, whole: bool = False) -> DataFrame:
        """See `Delivery.matching`."""
        return self.inbox.where(col("path").rlike(pattern)).selectExpr(
            *_SINGLE_CHUNK_EXPRS
        )

    def named(self, paths_df: DataFrame, lines_per_record: int) -> DataFrame:
        """See `Delivery.named`."""
        return self.inbox.join(paths_df.select("path").distinct(), "path").selectExpr(
            *_SINGLE_CHUNK_EXPRS
        )

    def versions(self, paths_df: DataFrame) -> DataFrame:
        """See `Delivery.versions`."""
        return self.inbox.selectExpr("path", "xxhash64(content) AS version").join(
            paths_df, "path", "left_semi"
        )


@dataclass(frozen=True)
class FolderDelivery:
    """A `Delivery` backed by files on disk, gzipped if named `*.gz`. Chunks are repartitioned for parallel parsing."""

    spark: SparkSession
    location: Location

    def matching(self, pattern: str, whole: bool = False) -> DataFrame:
        """See `Delivery.matching`."""
        paths_df = list_files(self.spark, self.location).where(
            col("path").rlike(pattern)
        )
        if whole:
            return read_chunks(paths_df, self.location, math.inf)
        return spread(
            read_chunks(paths_df, self.location, quoted=True), "path", "first_line"
        )

    def named(self, paths_df: DataFrame, lines_per_record: int) -> DataFrame:
        """See `Delivery.named`."""
        return spread(
            read_chunks(paths_df, self.location, lines_per_record=lines_per_record),
            "path",
            "first_line",
        )

    def versions(self, paths_df: DataFrame) -> DataFrame:
        """See `Delivery.versions`. Reads only file metadata."""
        return stat_files(paths_df, self.location).selectExpr(
            "path", "xxhash64(size_bytes, modified_ns) AS version"
        )


def open_delivery(
    spark: SparkSession, data_dir: str, inbox_dir: Location | None
) -> Delivery:
    """Return a `Delivery` for `inbox_dir` if given, otherwise for the `inbox_files` table in `data_dir`."""
    if inbox_dir:
        return FolderDelivery(spark, inbox_dir)
    return TableDelivery(read_table(spark, data_dir, "inbox_files"))
