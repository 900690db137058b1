"""Test helpers for reading a directory of tables in plain Python and comparing results."""

import gzip
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from strandloom.queries import load_reference_sql
from strandloom.schemas import TABLE_SCHEMAS


class Row(dict):
    """A dict-backed row with attribute access to its columns."""

    def __getattr__(self, name):
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    @property
    def isolate(self):
        return self.library_id, self.sample


class Tables:
    """DuckDB views over a directory of tables. `tables.name` returns the rows of a table or reference SQL query."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                self.duck.execute(f"CREATE VIEW {name} AS FROM '{path}'")

    @cache
    def __getattr__(self, name) -> list[Row]:
        if name.startswith("_"):
            raise AttributeError(name)
        result = self.duck.execute(
            f"FROM {name}" if name in TABLE_SCHEMAS else load_reference_sql(name)
        )
        columns = [column[0] for column in result.description]
        return [Row(zip(columns, values)) for values in result.fetchall()]


def collect_rows(df: DataFrame) -> list[Row]:
    return [Row(row) for row in df.toArrow().to_pylist()]


def get_expected_columns(job: str) -> list[str]:
    """Return the name and type of each column in a job's expected output schema."""
    text = (
        Path(__file__)
        .with_name("result_columns.txt")
        .read_text()
        .replace("\n    ", " ")
    )
    return re.search(rf"^{job}: (.*)", text, re.MULTILINE)[1].split(", ")


def group_rows(rows: Iterable[Row], *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, column) for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def assert_same_rows(actual: DataFrame | list[Row], expected: Iterable[Row]) -> None:
    """Assert that rows match on the columns of `actual`, ignoring order and rounding error in fractions and floats."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    columns = list(actual[0]) if actual else []
    left, right = (
        Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_key_without_floats)
        for rows in (left - right, right - left)
    )
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert len(extra) == len(
        missing
    ), f"{columns}: surplus {extra[:2]}, lacking {missing[:2]}"
    assert (
        not mismatches
    ), f"{columns}: {len(mismatches)} rows differ, such as {mismatches[0]}"


def read_text(path: Path) -> str:
    """Read a text file, decompressing it if it has a `.gz` suffix."""
    content = path.read_bytes()
    return (gzip.decompress(content) if path.suffix == ".gz" else content).decode()


def to_fastq_text(reads: Iterable[Row]) -> str:
    return "".join(f"@{read.read_id}\n{read.seq}\n+\n{read.qual}\n" for read in reads)


def read_result_files(folder: Path) -> dict[str, str]:
    """Return the text of each result file by relative path, skipping `_work` and empty (invalidated) files."""
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and "_work" not in path.parts and path.stat().st_size
    )
    return {str(path.relative_to(folder)): read_text(path) for path in files}


def modification_times(folder: Path) -> dict[str, int]:
    """Return the modification time of each file, excluding reports, which are rewritten on every run."""
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and path.parent.name != "reports"
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def other_strand(seq: str) -> str:
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


def canonical(seq: str) -> str:
    return min(seq, other_strand(seq))


def canonical_rotation(seq: str) -> str:
    return min(
        strand[i:] + strand[:i]
        for strand in (seq, other_strand(seq))
        for i in range(len(seq))
    )


def words(seq: str, k: int) -> list[str]:
    return [seq[i : i + k] for i in range(len(seq) - k + 1)]


def count_kmers(seqs: Iterable[str], k: int) -> Counter:
    return Counter(
        min(pair)
        for seq in seqs
        for pair in zip(words(seq, k), words(other_strand(seq), k)[::-1])
        if "N" not in pair[0]
    )


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(value) if isinstance(value, Fraction) else value


def _key_without_floats(values: tuple) -> str:
    return repr([value for value in values if not isinstance(value, float | tuple)])


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
