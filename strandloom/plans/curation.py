"""Jobs that keep the sample sheets and the run catalog up to date."""

import re

from pyspark.sql import DataFrame, SparkSession

from strandloom import layout
from strandloom.functions.sql import union_all
from strandloom.operators.catalog import CATALOG_COLUMNS, EXPORT_KEY, upsert_runs
from strandloom.operators.curation import build_sample_sheets, merge_sample_sheets
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import attach
from strandloom.schemas import TABLE_SCHEMAS
from strandloom.sources.batches import BatchLog
from strandloom.sources.deliveries import FolderDelivery
from strandloom.sources.folders import Folder, Location
from strandloom.sources.sheets import parse_sheets, sheet_records
from strandloom.sources.text import write_files

# Offset that sorts rows read from the folder before any rows supplied by the caller.
_FIRST_ROW_ORD = -(2**62)


def read_curated_sheets(spark: SparkSession, sheets_dir: Location) -> DataFrame:
    """Read the generated sheets in `sheets_dir` into a DataFrame with the `sample_sheets` schema.

    Raises ValueError if a sheet is missing a column, since skipping the sheet would lose its rows.
    """
    paths = [
        path
        for path in map(layout.curated_sheet, layout.ASSEMBLY_TYPES)
        if Folder.at(sheets_dir).has(path)
    ]
    if not paths:
        return spark.createDataFrame([], TABLE_SCHEMAS["sample_sheets"]).limit(0)
    pattern = rf"\A({'|'.join(map(re.escape, paths))})\z"
    rows, rejected = parse_sheets(
        FolderDelivery(spark, sheets_dir).matching(pattern), generated=True
    )
    if invalid_sheet := rejected.first():
        raise ValueError(f"The sheet {invalid_sheet.path} {invalid_sheet.reason}.")
    return rows.selectExpr(
        f"record_no + {_FIRST_ROW_ORD} AS row_ord",
        "path AS sheet_path",
        "false AS hand_written",
        "* EXCEPT (path, record_no)",
    )


def curate_sample_sheets(
    runinfo: DataFrame, sheets_dir: Location, known_rows: DataFrame | None = None
) -> DataFrame:
    """Curate every export, insert the new specimens into the three generated sheets, and return their rows.

    `known_rows` are sheet rows stored elsewhere, which are treated as existing. Each sheet is replaced atomically
    and rows are only ever added, so the job can safely be interrupted and rerun at any point.
    """
    existing = read_curated_sheets(runinfo.sparkSession, sheets_dir)
    existing = existing if known_rows is None else union_all(existing, known_rows)
    merged = checkpoint(merge_sample_sheets(existing, build_sample_sheets(runinfo)))
    write_files(
        sheets_dir,
        sheet_records(merged, rank=f"coalesce(row_ord, export_id - {_FIRST_ROW_ORD})"),
    )
    return merged.drop("row_ord")


def upsert_run_catalog(runinfo: DataFrame, catalog_dir: Location) -> DataFrame:
    """Upsert complete exports into the stored run catalog and return it. Previously applied exports are skipped."""
    log = BatchLog(runinfo.sparkSession, catalog_dir)
    applied_exports = log.latest("exports")
    batch = log.begin()
    exports = runinfo.select(*EXPORT_KEY)
    if applied_exports is not None:
        runinfo = attach(runinfo, applied_exports, EXPORT_KEY, "left_anti")
        exports = exports.union(applied_exports)
    catalog = batch.write(
        "runs",
        upsert_runs(
            log.latest("runs"), runinfo, batch.write("exports", exports.distinct())
        ),
    )
    batch.commit()
    return catalog.select(*CATALOG_COLUMNS)
