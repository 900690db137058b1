"""Format DataFrame rows as JSON, HTML and TSV text records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from strandloom.sources.delimited import delimited_line
from strandloom.sources.text import empty_file_records, text_records

REPORTS_DIR = "reports"


def json_records(df: DataFrame, path: Column) -> DataFrame:
    """Format each row as one line of JSON, including null fields."""
    line_expr = r"to_json(struct(*), map('ignoreNullFields', 'false')) || '\n'"
    return text_records(df, path, line_expr, name=f"left({line_expr}, 200)")


def report_records(report_name: str, df: DataFrame) -> DataFrame:
    """Format a job's rejected or skipped rows as `reports/<report_name>.jsonl`. The file is empty if there are none."""
    path = lit(f"{REPORTS_DIR}/{report_name}.jsonl")
    return json_records(df, path).union(
        empty_file_records(df.sparkSession.range(1, numPartitions=1), path)
    )


def html_records(df: DataFrame, path: Column, title: str) -> DataFrame:
    """Format each row as an HTML page with a table of its values."""
    row_exprs = (
        f"""'<tr><th>{name}</th><td>', replace(replace(coalesce(string({name}), ''), '&', '&amp;'), '<', '&lt;'),
            '</td></tr>\\n'"""
        for name in df.columns
    )
    header_expr = rf"""'<!DOCTYPE html>\n<meta charset="utf-8">\n<title>{title}</title>\n<table>\n'"""
    return text_records(
        df, path, rf"concat({header_expr}, {', '.join(row_exprs)}, '</table>\n')"
    )


def metrics_records(metrics_df: DataFrame, path: Column) -> DataFrame:
    """Format each metrics row as a TSV file with a header. Arrays are serialized as JSON."""
    header = r"\t".join(
        "library_ID" if name == "library_id" else name for name in metrics_df.columns
    )
    field_exprs = [
        f"{'to_json' if isinstance(c.dataType, ArrayType) else 'string'}({c.name})"
        for c in metrics_df.schema
    ]
    return text_records(
        metrics_df, path, rf"'{header}\n' || " + delimited_line(field_exprs, r"\t")
    )
