"""Directories on storage shared by all executors, and file listings as DataFrames."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import spread

# Subdirectory for a job's internal tables and staging files. Excluded from listings.
WORK_DIR = "_work"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_DDL = (
    "path string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)

Location = str | os.PathLike


@dataclass(frozen=True)
class Folder:
    """A serializable storage location, addressed by `filesystem` and `path` in PyArrow and by `uri` in Spark."""

    filesystem: fs.FileSystem
    path: str
    uri: str

    @classmethod
    def at(cls, location: Location) -> "Folder":
        """Create a `Folder` from a URI. As in Spark, a path with no scheme uses the session's default file system.

        A local directory must be mounted on all nodes.
        """
        uri = os.fspath(location).rstrip("/")
        if not urlparse(uri).scheme and not (
            default_fs := _default_file_system()
        ).startswith("file:"):
            if not uri.startswith("/"):
                raise ValueError(
                    f"Give {uri} as an absolute path or a URI, since it lies on {default_fs}."
                )
            uri = default_fs.rstrip("/") + uri
        if urlparse(uri).scheme in ("", "file"):
            path = os.path.abspath(uri.removeprefix("file://").removeprefix("file:"))
            return cls(fs.LocalFileSystem(), path, f"file:{path}")
        return cls(*fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1)), uri)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.filesystem, f"{self.path}/{name}", f"{self.uri}/{name}")

    def __fspath__(self) -> str:
        return self.uri

    def resolve(self, location: str) -> "Folder":
        """Resolve `location` relative to this directory, unless it is an absolute path or a URI."""
        return (
            Folder.at(location)
            if location.startswith("/") or urlparse(location).scheme
            else self / location
        )

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path `name`."""
        return (
            self.filesystem.get_file_info(f"{self.path}/{name}").type
            != fs.FileType.NotFound
        )

    def entries(self, recursive: bool = False) -> list[fs.FileInfo]:
        """List the directory's contents. Return an empty list if it does not exist."""
        return self.filesystem.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True, recursive=recursive)
        )


def _default_file_system() -> str:
    return (
        SparkSession.active()
        .sql("SET fs.defaultFS")
        .collect()[0]
        .value.replace("<undefined>", "file:///")
    )


def list_files(spark: SparkSession, location: Location, *subfolders: str) -> DataFrame:
    """List the files under `location`, optionally limited to `subfolders`, using the `file_listing` schema.

    The top two levels are listed one at a time, then their subtrees are listed recursively in parallel. Zero-byte
    files are flagged `incomplete`: they were either never written or truncated to invalidate them.
    """
    root = Folder.at(location)

    def expand_dirs(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    ~batch["is_folder"].to_numpy(zero_copy_only=False)
                ).cast(_ENTRY_SCHEMA)
                for name in batch["path"].filter(batch["is_folder"]).to_pylist():
                    file_infos = (root / name if name else root).entries(recursive)
                    columns = [
                        [
                            info.path.removeprefix(f"{root.path}/")
                            for info in file_infos
                        ],
                        [info.size for info in file_infos],
                        [
                            info.mtime_ns and info.mtime_ns // 1000
                            for info in file_infos
                        ],
                        [not info.is_file for info in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)

        return entries_df.mapInArrow(list_dirs, _ENTRY_DDL).where(
            f"NOT endswith('/' || path, '/{WORK_DIR}')"
        )

    start_dirs = [
        {"path": name, "is_folder": True}
        for name in subfolders or [""]
        if root.has(name)
    ]
    entries_df = spark.createDataFrame(
        pa.Table.from_pylist(start_dirs, _ENTRY_SCHEMA), _ENTRY_DDL
    )
    if start_dirs:
        entries_df = checkpoint(
            expand_dirs(
                spread(
                    expand_dirs(spread(expand_dirs(entries_df, False), "path"), False),
                    "path",
                ),
                True,
            )
        )
    return entries_df.where("NOT is_folder").selectExpr(
        "* EXCEPT (is_folder)", "size_bytes = 0 AS incomplete"
    )


def stream_files(spark: SparkSession, location: Location, subfolder: str) -> DataFrame:
    """Stream `file_listing` rows for files that land directly in `subfolder`. Reads only file metadata.

    Files must be moved into place atomically, as `write_files` does.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .load((Folder.at(location) / subfolder).uri)
    )
    return files_df.selectExpr(
        f"'{subfolder}/' || substring_index(path, '/', -1) AS path",
        "length AS size_bytes",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), timestamp_ntz'1970-01-01') AS modified_at",
        "false AS incomplete",
    )
