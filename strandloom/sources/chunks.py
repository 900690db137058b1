"""Read text files as record-aligned chunks with line numbers, which Spark's text reader does not provide."""

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from gzip import BadGzipFile, GzipFile
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from strandloom.scaling import limits
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import spread
from strandloom.sources.delimited import ENDS_WITHIN_QUOTES
from strandloom.sources.folders import Folder, Location

CHUNK_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_CHUNK_SCHEMA = pa.schema(
    {"path": pa.string(), "first_line": pa.int64(), "content": pa.string()}
)
_ENDS_WITHIN_QUOTES = re.compile(ENDS_WITHIN_QUOTES.encode())


def stat_files(paths_df: DataFrame, location: Location) -> DataFrame:
    """Return `size_bytes` and `modified_ns` for each distinct `path` that is a file.

    Relative paths are resolved against `location`.
    """
    root = Folder.at(location)

    def stat_paths(paths: pa.Array) -> pa.Array:
        files = (_file(root, path) for path in paths.to_pylist())
        file_infos = (file.filesystem.get_file_info(file.path) for file in files)
        stats = [
            (info.size if info.is_file else None, info.mtime_ns) for info in file_infos
        ]
        return pa.array(
            stats, pa.struct({"size_bytes": pa.int64(), "modified_ns": pa.int64()})
        )

    stat_udf = arrow_udf(
        stat_paths, "size_bytes bigint, modified_ns bigint"
    ).asNondeterministic()
    distinct_df = spread(paths_df.select("path").dropna(), "path").distinct()
    return (
        distinct_df.withColumn("facts", stat_udf("path"))
        .select("path", "facts.*")
        .where("size_bytes IS NOT NULL")
    )


def read_chunks(
    paths_df: DataFrame,
    location: Location,
    chunk_bytes: float = CHUNK_BYTES,
    lines_per_record: int = 1,
    quoted: bool = False,
) -> DataFrame:
    """Read the files in `paths_df`, relative to `location`, as rows of `path`, `first_line` and `content`.

    Chunks end after a complete record whose last line is non-empty, and never inside a field of `quoted` text.
    Large uncompressed files are read in parallel by byte range, after a first pass that counts lines. Gzipped and
    `quoted` files are not splittable, so each is streamed by a single task. Missing files produce no rows. A corrupt
    gzip file ends with an error marker line that no parser accepts as a record.
    """
    root = Folder.at(location)
    range_bytes = limits.RANGE_BYTES.of(paths_df)

    def count_lines(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        ranges = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist())
        counts = [
            _count_lines(_file(root, path), start, end) if end else None
            for path, start, end in ranges
        ]
        return pa.array(counts, pa.int64())

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end, line_offset in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            lines = _mark_record_boundaries(
                _iter_lines(_file(root, path), start),
                line_offset,
                lines_per_record,
                quoted,
            )
            for first_line, content in _iter_chunks(
                _lines_in_range(lines, start, end or math.inf), chunk_bytes, start == 0
            ):
                yield pa.record_batch(
                    [[path], [first_line], [content.decode(errors="replace")]],
                    schema=_CHUNK_SCHEMA,
                )

    unsplittable_expr = (
        "true" if quoted or math.isinf(chunk_bytes) else "endswith(path, '.gz')"
    )
    ranges_df = checkpoint(
        stat_files(paths_df, location)
        .selectExpr(
            "path", f"if({unsplittable_expr}, 0, greatest(size_bytes - 1, 0)) AS last"
        )
        .selectExpr("*", f"explode(sequence(0, last, {range_bytes})) AS start")
        .selectExpr(
            "path",
            "start",
            f"if(start + {range_bytes} <= last, start + {range_bytes}, NULL) AS end",
        )
        .transform(spread, "path", "start")
        .withColumn("n_lines", arrow_udf(count_lines, "bigint")("path", "start", "end"))
    )
    preceding_window = "PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = ranges_df.selectExpr(
        "path",
        "start",
        "end",
        f"zeroifnull(sum(n_lines) OVER ({preceding_window})) AS n_before",
    )
    return spread(offsets_df, "path", "start").mapInArrow(
        read_ranges, "path string, first_line bigint, content string"
    )


def _file(root: Folder, path: str) -> Folder:
    if re.match(r"\w+:/", path):
        return Folder.at(path)
    return Folder(root.filesystem, path, path) if path.startswith("/") else root / path


def _count_lines(file: Folder, start: int, end: int) -> int:
    with file.filesystem.open_input_file(file.path) as source:
        blocks = (
            source.read_at(min(_BUFFER_BYTES, end - offset), offset)
            for offset in range(start, end, _BUFFER_BYTES)
        )
        return sum(block.count(b"\n") for block in blocks)


def _iter_lines(file: Folder, start: int) -> Iterator[bytes]:
    with BufferedReader(
        file.filesystem.open_input_file(file.path), _BUFFER_BYTES
    ) as stream:
        stream.seek(start)
        try:
            yield from GzipFile(fileobj=stream) if file.path.endswith(".gz") else stream
        except (EOFError, BadGzipFile, zlib.error):
            yield b"(the rest of this file cannot be unzipped)\n"


def _mark_record_boundaries(
    lines: Iterable[bytes], line_offset: int, lines_per_record: int, quoted: bool
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield each line with its zero-based line number and whether a chunk may end after it."""
    in_quotes = False
    for line_no, line in enumerate(lines, line_offset):
        if quoted and b'"' in line:
            in_quotes = bool(_ENDS_WITHIN_QUOTES.fullmatch(b'"' * in_quotes + line))
        yield line_no, line, (
            line_no + 1
        ) % lines_per_record == 0 and not in_quotes and bool(line.strip(b"\r\n"))


def _lines_in_range(
    lines: Iterable[tuple[int, bytes, bool]], start: int, end: float
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield the lines of one byte range.

    Adjacent ranges are split after the first record whose last line starts past their shared boundary.
    """
    position, in_range = start, start == 0
    for entry in lines:
        _, line, ends_record = entry
        if in_range:
            yield entry
        if ends_record and position > end:
            return
        in_range = in_range or (ends_record and position > start)
        position += len(line)


def _iter_chunks(
    lines: Iterable[tuple[int, bytes, bool]], chunk_bytes: float, emit_if_empty: bool
) -> Iterator[tuple[int, bytes]]:
    buffer, size, line_no = [], 0, -1
    for line_no, line, ends_record in lines:
        buffer.append(line)
        size += len(line)
        if ends_record and size >= chunk_bytes:
            yield line_no + 1 - len(buffer), b"".join(buffer)
            buffer, size = [], 0
    if buffer or (emit_if_empty and line_no < 0):
        yield line_no + 1 - len(buffer), b"".join(buffer)
