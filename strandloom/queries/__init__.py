"""Job entry points. Each takes a Spark session and a directory of input tables and returns a DataFrame.

Jobs that also write files accept an `output_dir`, and resume when rerun with the same directory. If it is omitted,
they write to a new directory under `spark.checkpoint.dir`. Jobs that load text files read them from the
`inbox_files` table, or from `inbox_dir` if provided.

The `sql` directory contains reference implementations of many of the jobs, in DuckDB SQL over the same tables.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"


def has_reference_sql(name: str) -> bool:
    """Return whether `sql/<name>.sql` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Return the query in `sql/<name>.sql`, with the queries it depends on included as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = (_SQL_DIR / f"{query_name}.sql").read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in statements and has_reference_sql(dependency):
                add_with_dependencies(dependency)
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
