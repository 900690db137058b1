"""Change tracking for sequencing runs across successive exports of their projects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandloom.functions.sql import exprs, union_all
from strandloom.scaling.skew import attach

CATALOG_VALUE_COLUMNS = [
    "bioproject",
    "biosample",
    "sample_name",
    "library_layout",
    "bases",
    "release_date",
]
CATALOG_COLUMNS = [
    "run",
    *CATALOG_VALUE_COLUMNS,
    "first_export_id",
    "last_export_id",
    "n_exports",
    "withdrawn",
]
COMPARED_COLUMNS = sorted(
    [*CATALOG_VALUE_COLUMNS, "library_source", "library_strategy"]
)
EXPORT_KEY = ["export_file", "export_id"]


def upsert_runs(
    catalog: DataFrame | None, runinfo: DataFrame, exports: DataFrame
) -> DataFrame:
    """Upsert `runinfo` into the catalog. It must contain only complete, not yet applied exports, in any order.

    `exports` lists every export applied so far, including these. A run is marked withdrawn when its project has an
    export newer than the last one containing the run. In addition to `CATALOG_COLUMNS`, each row keeps
    `export_file`, which later upserts need.
    """
    value_cols = ", ".join([*CATALOG_VALUE_COLUMNS, "export_file"])
    updates = (
        runinfo.where("run IS NOT NULL")
        .groupBy("run", "export_id")
        .agg(expr(f"max_by(struct({value_cols}), row_ord) AS last"))
        .selectExpr(
            "run",
            "last.*",
            "export_id AS first_export_id",
            "export_id AS last_export_id",
            "1L AS n_exports",
        )
    )
    merged = (
        (updates if catalog is None else union_all(catalog, updates))
        .groupBy("run")
        .agg(
            *exprs(
                f"max_by(struct({value_cols}), last_export_id) AS last",
                "min(first_export_id) AS first_export_id",
                "max(last_export_id) AS last_export_id",
                "sum(n_exports) AS n_exports",
            )
        )
        .select("run", "last.*", "first_export_id", "last_export_id", "n_exports")
    )
    latest_exports = exports.groupBy("export_file").agg(
        expr("max(export_id) AS newest")
    )
    return attach(merged, latest_exports, ["export_file"]).selectExpr(
        "* EXCEPT (newest)", "newest > last_export_id AS withdrawn"
    )


def diff_exports(runinfo: DataFrame) -> DataFrame:
    """Return the runs that each export added, removed or changed relative to the project's previous export."""
    window_sql = "OVER (PARTITION BY export_file ORDER BY export_id)"
    adjacent_exports = (
        runinfo.select(*EXPORT_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"lag(export_id) {window_sql} AS before",
            f"lead(export_id) {window_sql} AS after",
        )
    )
    # Emit each row twice: as the new state in its own export's diff, and as the old state in the next export's diff.
    stack_sql = "stack(2, export_id, before, true, after, export_id, false) AS (export_id, previous_export_id, is_new)"
    state_sql = f"min_by(struct({', '.join(COMPARED_COLUMNS)}), row_ord)"
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_COLUMNS
    )
    keys = [*EXPORT_KEY, "run", "previous_export_id"]
    return (
        attach(runinfo.where("run IS NOT NULL"), adjacent_exports, EXPORT_KEY)
        .selectExpr("export_file", "run", "row_ord", *COMPARED_COLUMNS, stack_sql)
        .where("export_id IS NOT NULL AND previous_export_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *exprs(
                f"{state_sql} FILTER (WHERE NOT is_new) AS old",
                f"{state_sql} FILTER (WHERE is_new) AS new",
            )
        )
        .where("NOT old <=> new")
        .selectExpr(
            *keys,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
        )
    )
