"""CSV parsing and formatting for run metadata exports and sample sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, regexp_substr, when

from strandloom import layout
from strandloom.sources.delimited import Parsed, delimited_line, parse_csv
from strandloom.sources.text import text_records

# CSV header to column name mappings for exports and sample sheets, in file order.
EXPORT_COLUMNS = {
    "Run": "run",
    "ReleaseDate": "release_date",
    "bases": "bases",
    "LibraryStrategy": "library_strategy",
    "LibrarySource": "library_source",
    "LibraryLayout": "library_layout",
    "BioProject": "bioproject",
    "BioSample": "biosample",
    "SampleName": "sample_name",
}
SHEET_COLUMNS = {
    "BioSample": "biosample",
    "BioProject": "bioproject",
    "sample": "sample",
    "library_ID": "library_id",
    "short_R1_filename": "short_r1_filename",
    "short_R2_filename": "short_r2_filename",
    "long_filename": "long_filename",
}
_SHORT_SHEET_REQUIRED_COLUMNS = [
    "sample",
    "library_ID",
    "short_R1_filename",
    "short_R2_filename",
]


def parse_exports(chunks_df: DataFrame) -> Parsed:
    """Parse run metadata exports into typed rows. Invalid dates and base counts become null."""
    parsed_df, rejected_df = parse_csv(
        chunks_df, EXPORT_COLUMNS, lit(list(EXPORT_COLUMNS)), repeated_headers=True
    )
    timestamp_pattern = (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?\z"
    )
    typed_cols = {
        "release_date": regexp_substr("release_date", lit(timestamp_pattern)).try_cast(
            "timestamp_ntz"
        ),
        "bases": regexp_substr("bases", lit(r"\A[0-9]{1,18}\z")).cast("bigint"),
    }
    return Parsed(parsed_df.withColumns(typed_cols), rejected_df)


def parse_sheets(chunks_df: DataFrame, generated: bool = False) -> Parsed:
    """Parse sample sheets from directories named `<assembly_type>_assembly`, leaving all values as strings.

    Hybrid and short-read sheets must have the columns their workflow requires; `generated` sheets must have them all.
    """
    is_hybrid = col("path").rlike(r"hybrid_assembly/[^/]*\z")
    required_cols = when(
        is_hybrid, lit([*_SHORT_SHEET_REQUIRED_COLUMNS, "long_filename"])
    ).otherwise(lit(_SHORT_SHEET_REQUIRED_COLUMNS))
    parsed_df, rejected_df = parse_csv(
        chunks_df,
        SHEET_COLUMNS,
        lit(list(SHEET_COLUMNS)) if generated else required_cols,
    )
    assembly_type = regexp_extract("path", r"([a-z]+)_assembly/[^/]*\z", 1).alias(
        "assembly_type"
    )
    return Parsed(
        parsed_df.select("path", "record_no", assembly_type, *SHEET_COLUMNS.values()),
        rejected_df,
    )


def sheet_records(df: DataFrame, rank: str) -> DataFrame:
    """Format the three generated sheets as text records: a header each, then rows sorted by the SQL expression `rank`."""
    path = layout.render_template(layout.curated_sheet("{assembly_type}"))
    assembly_types_df = df.sparkSession.sql(
        f"SELECT explode(array{tuple(layout.ASSEMBLY_TYPES)}) AS assembly_type"
    )
    headers_df = text_records(
        assembly_types_df, path, rf"'{','.join(SHEET_COLUMNS)}\n'", rank="NULL"
    )
    return headers_df.union(
        text_records(
            df, path, delimited_line(list(SHEET_COLUMNS.values())), rank, "biosample"
        )
    )
