"""Build sample sheets from run metadata, listing each biosample's assembly type and read files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from strandloom.functions.sql import exprs, union_all
from strandloom.layout import ASSEMBLY_TYPES
from strandloom.scaling.skew import attach

FILENAME_COLUMNS = ["short_r1_filename", "short_r2_filename", "long_filename"]
SHEET_VALUE_COLUMNS = ["bioproject", "sample", "library_id", *FILENAME_COLUMNS]
SHEET_KEY = ["assembly_type", "biosample"]

# Order by bases descending with nulls last, breaking ties by input row order.
_RUN_RANK_SQL = "struct(bases IS NULL, ~bases, row_ord)"
_SHEET_ROW_SQL = f"struct({', '.join(SHEET_VALUE_COLUMNS)}, export_id)"


def select_wgs_runs(runinfo: DataFrame) -> DataFrame:
    """Filter to whole-genome sequencing runs of genomic DNA."""
    return runinfo.where("library_strategy = 'WGS' AND library_source = 'GENOMIC'")


def best_run_per_layout(runinfo: DataFrame, export: str = "export_id") -> DataFrame:
    """Select the largest WGS run per export, biosample and layout, and count the discarded rows and bases."""
    keys = [export, "biosample", "library_layout"]
    return (
        select_wgs_runs(runinfo)
        .where("biosample IS NOT NULL AND library_layout IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *exprs(
                f"min_by(struct(row_ord, run, bases, bioproject, sample_name, release_date), {_RUN_RANK_SQL}) AS best",
                "count(*) - 1 AS discarded_rows",
                "zeroifnull(sum(bases)) AS all_bases",
            )
        )
        .selectExpr(
            *keys,
            "best.*",
            "discarded_rows",
            "all_bases - zeroifnull(best.bases) AS discarded_bases",
        )
    )


def derive_read_filenames(runs: DataFrame) -> DataFrame:
    """Add each run's FASTQ download filenames. All SINGLE runs are assumed to be long reads."""
    return runs.selectExpr(
        "*",
        "if(library_layout = 'PAIRED', run || '_1.fastq.gz', NULL) AS short_r1_filename",
        "if(library_layout = 'PAIRED', run || '_2.fastq.gz', NULL) AS short_r2_filename",
        "if(library_layout = 'SINGLE', run || '.fastq.gz', NULL) AS long_filename",
    )


def sanitize_sample_names(runs: DataFrame) -> DataFrame:
    """Add `sample`: the submitted name with each hyphen, dot and whitespace character replaced by an underscore."""
    return runs.withColumn(
        "sample", regexp_replace("sample_name", r"[-.\p{IsWhite_Space}]", "_")
    )


def derive_library_ids(runs: DataFrame) -> DataFrame:
    """Add `library_id`, built from the release date and bioproject."""
    return runs.selectExpr(
        "*",
        "date_format(date(release_date), 'yyyyMMdd') || '-' || bioproject AS library_id",
    )


def collapse_biosamples(runs: DataFrame, export: str = "export_id") -> DataFrame:
    """Aggregate to one row per export and biosample, taking each column's first non-null value in layout order."""
    agg_exprs = (
        f"min_by({name}, nvl2({name}, library_layout, NULL)) AS {name}"
        for name in SHEET_VALUE_COLUMNS
    )
    return runs.groupBy(export, "biosample").agg(*exprs(*agg_exprs))


def classify_samples(samples: DataFrame) -> DataFrame:
    """Add `assembly_type` based on the available read files, dropping biosamples that match no type."""
    has_paired_reads = "short_r1_filename IS NOT NULL AND short_r2_filename IS NOT NULL"
    return samples.selectExpr(
        "*",
        f"""CASE WHEN {has_paired_reads} THEN nvl2(long_filename, 'hybrid', 'short')
                 WHEN long_filename IS NOT NULL THEN 'long' END AS assembly_type""",
    ).where("assembly_type IS NOT NULL")


def build_sample_sheets(runinfo: DataFrame, export: str = "export_id") -> DataFrame:
    """Build sample sheet rows for each export independently."""
    return (
        best_run_per_layout(runinfo, export)
        .transform(derive_read_filenames)
        .transform(sanitize_sample_names)
        .transform(derive_library_ids)
        .transform(collapse_biosamples, export)
        .transform(classify_samples)
    )


def earliest_sheet_rows(new_rows: DataFrame) -> DataFrame:
    """Deduplicate by sheet and biosample, keeping the row from the earliest export."""
    earliest_row = expr(f"min_by({_SHEET_ROW_SQL}, export_id) AS first")
    return new_rows.groupBy(*SHEET_KEY).agg(earliest_row).select(*SHEET_KEY, "first.*")


def merge_sample_sheets(sheets: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert biosamples that are missing from the generated `sheets`. Existing rows are never updated.

    Rows from `sheets` keep their `row_ord`, and inserted rows keep their `export_id`.
    """
    existing = sheets.where("NOT hand_written AND biosample IS NOT NULL")
    first_row_sql = f"min_by(struct({_SHEET_ROW_SQL} AS row, row_ord), struct(export_id, row_ord)) AS winner"
    return (
        union_all(
            existing.select(*SHEET_KEY, *SHEET_VALUE_COLUMNS, "row_ord"), new_rows
        )
        .groupBy(*SHEET_KEY)
        .agg(expr(first_row_sql))
        .select(*SHEET_KEY, "winner.row.*", "winner.row_ord")
    )


def stale_sheet_rows(sheets: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return merged rows that differ from the latest export or are superseded by a hybrid row."""
    latest_rows = new_rows.groupBy(*SHEET_KEY).agg(
        expr(f"max_by({_SHEET_ROW_SQL}, export_id) AS latest")
    )

    def differs_sql(columns: list[str]) -> str:
        return (
            "latest IS NOT NULL AND NOT ("
            + " AND ".join(f"{c} <=> latest.{c}" for c in columns)
            + ")"
        )

    reasons_sql = f"""array_compact(array(
        if(in_hybrid_sheet AND assembly_type != 'hybrid', 'has_hybrid', NULL),
        if({differs_sql(FILENAME_COLUMNS)}, 'other_files', NULL),
        if({differs_sql(["sample", "library_id"])}, 'other_names', NULL)))"""
    return (
        merge_sample_sheets(sheets, new_rows)
        .join(latest_rows, SHEET_KEY, "left")
        .selectExpr(
            "*",
            "max(assembly_type = 'hybrid') OVER (PARTITION BY biosample) AS in_hybrid_sheet",
        )
        .selectExpr(
            *SHEET_KEY,
            f"explode({reasons_sql}) AS reason",
            "library_id",
            "sample",
            "latest.export_id AS latest_export_id",
        )
    )


def cross_project_hybrids(runinfo: DataFrame) -> DataFrame:
    """Return the best short and long run for biosamples that have both, but never in the same export."""
    layouts = {"short": "PAIRED", "long": "SINGLE"}
    ranked_run_sql = f"struct({_RUN_RANK_SQL} AS rank, run, bioproject, bases)"
    best_run_exprs = (
        f"min(if(library_layout = '{code}', {ranked_run_sql}, NULL)) AS {kind}"
        for kind, code in layouts.items()
    )
    return (
        best_run_per_layout(runinfo)
        .where("run IS NOT NULL AND library_layout IN ('PAIRED', 'SINGLE')")
        .groupBy("biosample")
        .agg(
            *exprs(
                *best_run_exprs, "count(*) > count(DISTINCT export_id) AS in_one_export"
            )
        )
        .where("short IS NOT NULL AND long IS NOT NULL AND NOT in_one_export")
        .selectExpr(
            "biosample",
            *(
                f"{kind}.{name} AS {kind}_{name}"
                for kind in layouts
                for name in ["run", "bioproject", "bases"]
            ),
        )
    )


def project_yield_summary(runinfo: DataFrame) -> DataFrame:
    """Summarize the runs, samples and selected bases in each project's latest export, with a grand total row."""
    latest_exports = runinfo.groupBy("export_file").agg(
        expr("max(export_id) AS export_id")
    )
    latest_rows = attach(
        runinfo, latest_exports, ["export_file", "export_id"], "left_semi"
    )
    selected_runs = derive_read_filenames(
        best_run_per_layout(latest_rows, "export_file")
    ).dropna("all", subset=FILENAME_COLUMNS)
    combined = union_all(
        latest_rows.select("export_file", "row_ord", "run", "biosample"),
        build_sample_sheets(latest_rows, "export_file").select(
            "export_file", "assembly_type"
        ),
        selected_runs.select("export_file", "bases"),
    )
    # A rollup over empty input has no total row. This placeholder guarantees one without affecting any metric.
    placeholder_row = runinfo.sparkSession.sql("SELECT string(NULL) AS export_file")
    return (
        union_all(combined, placeholder_row)
        .rollup("export_file")
        .agg(
            *exprs(
                "grouping(export_file) = 1 AS is_total",
                "count(row_ord) AS n_rows",
                "count(DISTINCT run) AS n_runs",
                "count(DISTINCT biosample) AS n_biosamples",
                *(
                    f"count_if(assembly_type = '{kind}') AS {kind}_samples"
                    for kind in ASSEMBLY_TYPES
                ),
                "zeroifnull(sum(bases)) AS selected_bases",
            )
        )
        .where("is_total OR n_rows > 0")
        .selectExpr("is_total", "* EXCEPT (is_total)")
    )
