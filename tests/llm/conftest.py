"""Shared fixtures for the text corpus tests."""

import duckdb
import pyarrow.parquet as pq
import pytest

from strandloom.llm.queries import load_reference_sql
from tests.llm.corpus import ALL_DOCS, to_arrow_table
from tests.support import Row


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(to_arrow_table(ALL_DOCS), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def by_sql():
    """Return a function that runs a reference SQL query in DuckDB against a folder's documents table."""

    def run_query(name, folder):
        connection = duckdb.connect()
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        result = connection.execute(load_reference_sql(name))
        columns = [column[0] for column in result.description]
        return [Row(zip(columns, values)) for values in result.fetchall()]

    return run_query
