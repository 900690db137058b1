"""Write text files to exact paths, which Spark's text writer does not support.

A DataFrame of text records has the output `path`, the `text` to write, and the sort keys `rank` and `name`, which
order the records within a file. Paths ending in `.gz` are gzipped. Each path is a single file, regardless of size.

Records shared by two files only need to be sorted once. Their `twin` column holds the secondary path, where they
are written before that file's own records.
"""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import partial
from itertools import accumulate, groupby
from posixpath import dirname
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import arrow_udf, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.functions.sql import exprs, union_all
from strandloom.kernels.ragged import text_bytes
from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import spread
from strandloom.schemas import ISOLATE_KEY
from strandloom.sources.folders import WORK_DIR, Folder, Location

# SQL expression for the hash that links an output file to its isolate.
OWNER_HASH_SQL = f"xxhash64({', '.join(ISOLATE_KEY)})"

_GZIP_LEVEL, _GZIP_FORMAT = 1, 31
_BUFFER_BYTES = 1 << 20
_MAX_NAME_LENGTH = 245
_PART_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "owner": pa.int64(),
        "turn": pa.int64(),
        "name": pa.string(),
        "size": pa.int64(),
    }
)
_COPIES_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "target": pa.string(), "offset": pa.int64()})
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "owner": pa.int64(),
        "size_bytes": pa.int64(),
        "copies": _COPIES_TYPE,
    }
)


class RangePartitionedRecords(NamedTuple):
    """Text `records` whose partitions hold consecutive ranges of each file, so they can be written without a shuffle.

    They are written after the file's other records, or after the other shared records in a secondary (`twin`) file.
    """

    records: DataFrame


Records = DataFrame | RangePartitionedRecords


def text_records(
    df: DataFrame,
    path: Column,
    text_expr: str,
    rank: str = "0",
    name: str = "''",
    secondary_path: Column | None = None,
) -> DataFrame:
    """Convert `df` to text records. `text_expr`, `rank` and `name` are SQL; the text must include its line endings."""
    owner = OWNER_HASH_SQL if set(ISOLATE_KEY) <= set(df.columns) else "bigint(NULL)"
    return df.select(
        path.alias("path"),
        lit(secondary_path).cast("string").alias("twin"),
        *exprs(
            f"{owner} AS owner",
            f"bigint({rank}) AS rank",
            f"string({name}) AS name",
            f"{text_expr} AS text",
        ),
    )


def empty_file_records(df: DataFrame, path: Column) -> DataFrame:
    """Return empty text records that force these files to be created or overwritten."""
    return text_records(df, path, "''")


def write_files(
    location: Location,
    *records: Records,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Write text records to their files under `location`, atomically replacing any existing file.

    Records are range-partitioned and sorted, so large files are formatted and compressed in parallel. Part files are
    staged and merged only after all are written, which makes task retries safe. On a mounted file system, large
    files are also merged in parallel. Other stores allow one writer per file, so a single task concatenates the parts.

    Returns the `path`, `owner` and `size_bytes` of each file, materialized by the action `store`.
    """
    root = Folder.at(location)
    staging = root / WORK_DIR / f"staging-{uuid.uuid4().hex}"
    staged_dfs = (
        df.drop("rank", "name").mapInArrow(
            partial(_stage_parts, staging, table_no), from_arrow_schema(_PART_SCHEMA)
        )
        for table_no, df in enumerate(_sort_records(records))
    )
    parts_df = spread(union_all(*staged_dfs), "path")
    files_df = parts_df.groupBy("path").agg(
        *exprs(
            "max(owner) AS owner",
            "sort_array(collect_list((turn, name, size))) AS pieces",
        )
    )
    max_bytes = (
        limits.COPY_BYTES.of(files_df)
        if isinstance(root.filesystem, fs.LocalFileSystem)
        else float("inf")
    )
    manifest_df = files_df.mapInArrow(
        partial(_merge_parts, staging, root, max_bytes),
        from_arrow_schema(_WRITE_RESULT_SCHEMA),
    )
    deferred_merges = Observation()
    root.filesystem.create_dir(staging.path)
    try:
        manifest_df = store(
            manifest_df.observe(deferred_merges, count("copies").alias("n"))
        )
        if deferred_merges.get["n"]:
            _merge_parts_in_parallel(
                manifest_df.selectExpr("path", "inline(copies)"), staging, root
            )
    finally:
        root.filesystem.delete_dir(staging.path)
    return manifest_df.drop("copies")


def truncate_files(location: Location, paths_df: DataFrame) -> None:
    """Truncate the files in `paths_df` to invalidate their stale contents. Missing files are skipped."""
    root = Folder.at(location)

    def truncate(path: str) -> None:
        if root.filesystem.get_file_info((root / _sanitize_path(path)).path).size:
            root.filesystem.open_output_stream(
                (root / _sanitize_path(path)).path, compression=None
            ).close()

    _with_side_effect(
        spread(paths_df.select("path").dropna(), "path"), truncate
    ).count()


def replace_files(
    location: Location, expected_paths_df: DataFrame, *records: Records
) -> None:
    """Call `write_files`, then truncate files from an earlier run at expected paths that now have no records."""
    is_rerun = bool(Folder.at(location).entries())
    written_df = write_files(location, *records)
    if is_rerun:
        truncate_files(
            location,
            expected_paths_df.select(sanitize_path_column("path").alias("path")).join(
                written_df, "path", "left_anti"
            ),
        )


def sanitize_path_column(path: Column | str) -> Column:
    """Return the path that `write_files` uses for `path`, which differs only if a component is invalid."""

    def sanitize_paths(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_sanitize_path(path) for path in paths.to_pylist()], pa.string()
        )

    return arrow_udf(sanitize_paths, "string")(path)


def _sort_records(records: Sequence[Records]) -> Iterator[DataFrame]:
    """Yield sorted DataFrames: the union of all records that need a shuffle, then each `RangePartitionedRecords`."""
    sort_cols = ["path", "rank", "name"]
    if unpartitioned_dfs := [
        record_set
        for record_set in records
        if not isinstance(record_set, RangePartitionedRecords)
    ]:
        yield union_all(*unpartitioned_dfs).orderBy(*sort_cols)
    yield from (
        record_set.records.sortWithinPartitions(*sort_cols)
        for record_set in records
        if isinstance(record_set, RangePartitionedRecords)
    )


def _sanitize_path(path: str) -> str:
    """Replace path components that allow directory traversal or are invalid file names with hash-based names."""

    def sanitize_component(name: str) -> str:
        if (
            name in ("", ".", "..")
            or "\0" in name
            or len(name.encode()) > _MAX_NAME_LENGTH
        ):
            return hashlib.sha256(name.encode()).hexdigest()[:16] + name[-32:].replace(
                "\0", ""
            )
        return name

    return "/".join(map(sanitize_component, path.split("/")))


class _StagedPart:
    """A part file staged by one task for one output file. `turn` is the sort key used to merge the parts."""

    def __init__(self, staging: Folder, path: str, owner: int | None, turn: int):
        self.facts = {
            "path": path,
            "owner": owner,
            "turn": turn,
            "name": uuid.uuid4().hex,
        }
        self._file = staging.filesystem.open_output_stream(
            (staging / self.facts["name"]).path, compression=None
        )
        self._gzip = (
            zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            if path.endswith(".gz")
            else None
        )

    def write(self, texts: pa.Array) -> None:
        """Append `texts` to the part file."""
        data = text_bytes(texts).values.data
        self._file.write(self._gzip.compress(data) if self._gzip else data)

    def close(self) -> None:
        """Flush and close the part file, and record its size."""
        with self._file:
            self._file.write(self._gzip.flush() if self._gzip else b"")
            self.facts["size"] = self._file.tell()


def _stage_parts(
    staging: Folder, table_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    part_metadata = []
    task_order = (table_no << 32) + TaskContext.get().partitionId()
    for path, path_batches in groupby(
        _split_batches_by_path(batches), key=lambda batch: batch["path"][0].as_py()
    ):
        with ExitStack() as stack:
            parts_by_path = {}
            for batch in path_batches:
                writes = [(path, task_order + (1 << 62), batch["text"])]
                for secondary_path in batch["twin"].drop_null().unique():
                    writes.append(
                        (
                            secondary_path.as_py(),
                            task_order,
                            batch["text"].filter(
                                pc.equal(batch["twin"], secondary_path)
                            ),
                        )
                    )
                for output_path, part_order, texts in writes:
                    if output_path not in parts_by_path:
                        part = _StagedPart(
                            staging, output_path, batch["owner"][0].as_py(), part_order
                        )
                        parts_by_path[output_path] = stack.enter_context(closing(part))
                    parts_by_path[output_path].write(texts)
        part_metadata += (part.facts for part in parts_by_path.values())
    yield pa.RecordBatch.from_pylist(part_metadata, _PART_SCHEMA)


def _split_batches_by_path(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever `path` changes."""
    for batch in batches:
        ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *ends], ends))


def _merge_parts(
    staging: Folder, root: Folder, max_bytes: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge and publish each file. For multipart files over `max_bytes`, defer the merge and list it in `copies`."""
    for batch in batches:
        files = batch.to_pylist()
        for file in files:
            part_names = [part["name"] for part in file["pieces"]]
            *offsets, size = accumulate(
                (part["size"] for part in file["pieces"]), initial=0
            )
            file |= {"path": _sanitize_path(file["path"]), "size_bytes": size}
            if len(part_names) == 1:
                _publish(staging, root, file["path"], part_names[0])
                continue
            target = uuid.uuid4().hex
            with staging.filesystem.open_output_stream(
                (staging / target).path, compression=None
            ) as merged_file:
                if size > max_bytes:
                    file["copies"] = [
                        (name, target, offset)
                        for name, offset in zip(part_names, offsets)
                    ]
                    continue
                for name in part_names:
                    _copy_part(staging / name, merged_file)
            _publish(staging, root, file["path"], target)
        yield pa.RecordBatch.from_pylist(files, _WRITE_RESULT_SCHEMA)


def _merge_parts_in_parallel(
    copies_df: DataFrame, staging: Folder, root: Folder
) -> None:
    def copy_at_offset(path: str, name: str, target: str, offset: int) -> None:
        with open((staging / target).path, "r+b") as merged_file:
            merged_file.seek(offset)
            _copy_part(staging / name, merged_file)

    _with_side_effect(spread(copies_df, "name"), copy_at_offset).count()
    _with_side_effect(
        copies_df.select("path", "target").distinct(), partial(_publish, staging, root)
    ).count()


def _copy_part(part: Folder, target: BinaryIO) -> None:
    with part.filesystem.open_input_stream(part.path, compression=None) as source:
        while block := source.read(_BUFFER_BYTES):
            target.write(block)


def _publish(staging: Folder, root: Folder, path: str, target: str) -> None:
    root.filesystem.create_dir(dirname((root / path).path))
    # A previous task attempt may have already moved the file.
    if staging.has(target) or not root.has(path):
        root.filesystem.move((staging / target).path, (root / path).path)


def _with_side_effect(df: DataFrame, action: Callable[..., None]) -> DataFrame:
    """Return `df` unchanged, calling `action` with each row's columns as keyword arguments when it is evaluated."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
            yield batch

    return df.mapInArrow(apply_action, df.schema)
