"""Read-only reports that reconcile the expected workflow files against a filesystem listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, octet_length, when

from strandloom import layout
from strandloom.functions.sequences import is_well_formed_contig
from strandloom.functions.sql import exprs
from strandloom.operators.curation import FILENAME_COLUMNS
from strandloom.operators.sheets import assembly_targets, first_read_paths, read_path
from strandloom.schemas import DRAFT_KEY, ISOLATE_KEY, TARGET_KEY


def with_file_status(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the listing's metadata for each `path`, and a `status`: missing, incomplete or present."""
    file_metadata = listing.selectExpr(
        "path",
        "if(incomplete, 'incomplete', 'present') AS status",
        "size_bytes",
        "modified_at",
    )
    return expected.join(file_metadata, "path", "left").fillna("missing", "status")


def update_listing(listing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `listing`, keyed by `path`."""
    return listing.join(updates, "path", "left_anti").unionByName(updates)


def build_result_manifest(sheets: DataFrame) -> DataFrame:
    """Return one row per assembly target and artifact that its workflow must produce."""
    return _expected_target_files(first_read_paths(sheets), with_reads=False)


def result_manifest_status(sheets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the result manifest with the status of each file."""
    manifest = with_file_status(build_result_manifest(sheets), listing)
    return manifest.select(
        *TARGET_KEY, "artifact", "path", "status", "size_bytes", "modified_at"
    )


def pending_stages(sheets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the status of each stage per isolate: `done`, ready to `run`, or `blocked` by a missing read file."""
    files = with_file_status(
        _expected_target_files(first_read_paths(sheets), with_reads=True), listing
    )
    stages = {
        stage.name: stage
        for workflow in layout.WORKFLOWS.values()
        for stage in workflow
    }
    stage_by_output = {
        artifact: stage.name for stage in stages.values() for artifact in stage.outputs
    }
    agg_exprs = []
    for name in [*layout.READ_PATHS, *stage_by_output]:
        is_present = f"artifact = '{name}' AND status = 'present'"
        agg_exprs += [
            f"any({is_present}) AS has_{name}",
            f"max(if({is_present}, modified_at, NULL)) AS {name}_time",
        ]
    targets = files.groupBy(*TARGET_KEY).agg(*exprs(*agg_exprs))
    for name, inputs, outputs in stages.values():
        input_times, output_times = (
            ", ".join(f"{file}_time" for file in names) for names in (inputs, outputs)
        )
        done_conditions = [f"has_{file}" for file in outputs] + [
            f"{stage_by_output[file]} = 'done'"
            for file in inputs
            if file in stage_by_output
        ]
        done_conditions += [
            f"(array_max(array({input_times})) > array_min(array({output_times}))) IS NOT TRUE"
        ]
        blocked_conditions = [
            (
                f"{stage_by_output[file]} = 'blocked'"
                if file in stage_by_output
                else f"NOT has_{file}"
            )
            for file in inputs
        ]
        status = f"CASE WHEN {' AND '.join(done_conditions)} THEN 'done' WHEN {' OR '.join(blocked_conditions)} THEN 'blocked' ELSE 'run' END"
        targets = targets.withColumn(name, expr(status))
    in_workflow = " OR ".join(
        f"assembly_type = '{assembly_type}' AND stage IN {tuple(stage.name for stage in workflow)}"
        for assembly_type, workflow in layout.WORKFLOWS.items()
    )
    return targets.unpivot(TARGET_KEY, list(stages), "stage", "status").where(
        in_workflow
    )


def orphan_files(sheets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the read and result files that are not referenced by any sample sheet row."""
    result_dir = layout.render_template(
        f"{layout.RESULTS_DIR}/{layout.isolate_dir_template()}"
    )
    referenced_paths = sheets.select(
        explode(array(result_dir, *map(read_path, FILENAME_COLUMNS))).alias("claim")
    )
    files = listing.selectExpr(
        "path",
        f"""CASE WHEN startswith(path, '{layout.READS_DIR}/') THEN 'reads'
                 WHEN startswith(path, '{layout.RESULTS_DIR}/') THEN 'results' END AS area""",
        "size_bytes",
        "modified_at",
        "incomplete",
    ).where("area IS NOT NULL")
    # Names may contain slashes, so any directory at depth four or more could be an isolate directory.
    parent_dirs = "transform(sequence(4, greatest(4, regexp_count(path, '/'))), n -> substring_index(path, '/', n) || '/')"
    candidates = files.selectExpr(
        "path", f"explode(if(area = 'reads', array(path), {parent_dirs})) AS claim"
    )
    matched_files = candidates.where("startswith(path, claim)").join(
        referenced_paths.distinct(), "claim", "left_semi"
    )
    return files.join(matched_files, "path", "left_anti")


def build_assembly_grid(sheets: DataFrame) -> DataFrame:
    """Return the expected drafts for each hybrid isolate: one per external assembler and read subset."""
    return (
        assembly_targets(sheets, "hybrid")
        .withColumn("assembler", explode(lit(layout.ASSEMBLERS)))
        .withColumn("subset", explode(lit(layout.SUBSETS)))
        .withColumn("reads_file", layout.render_template("sample_{subset}.fastq"))
        .withColumn("out_prefix", layout.render_template("{assembler}_{subset}"))
    )


def draft_grid_status(sheets: DataFrame, drafts: DataFrame) -> DataFrame:
    """Return the assembly grid with the contig count, total bases and delivery status of each expected draft."""
    valid_bases = when(is_well_formed_contig(), octet_length("seq")).alias("bases")
    draft_stats = (
        drafts.select(*DRAFT_KEY, "contig_id", valid_bases)
        .distinct()
        .groupBy(*DRAFT_KEY)
        .agg(*exprs("count(bases) AS contigs", "sum(bases) AS bases"))
    )
    return (
        build_assembly_grid(sheets)
        .join(draft_stats, DRAFT_KEY, "left")
        .selectExpr(
            "* EXCEPT (contigs, bases)",
            "zeroifnull(contigs) AS n_contigs",
            "zeroifnull(bases) AS total_bases",
            "CASE WHEN contigs > 0 THEN 'delivered' WHEN contigs = 0 THEN 'malformed' ELSE 'missing' END AS status",
        )
    )


def _expected_target_files(targets: DataFrame, with_reads: bool) -> DataFrame:
    types_by_artifact = {}
    for assembly_type, stages in layout.WORKFLOWS.items():
        for artifact in (artifact for stage in stages for artifact in stage.outputs):
            types_by_artifact.setdefault(artifact, []).append(f"'{assembly_type}'")
    map_entries = [
        f"'{name}', if(assembly_type IN ({', '.join(assembly_types)}), {name}, NULL)"
        for name, assembly_types in types_by_artifact.items()
    ]
    if with_reads:
        map_entries += [f"'{name}', {name}" for name in layout.READ_PATHS]
    return (
        targets.withColumns(
            {artifact: layout.project_path(artifact) for artifact in types_by_artifact}
        )
        .selectExpr(
            "assembly_type",
            *ISOLATE_KEY,
            f"explode(map({', '.join(map_entries)})) AS (artifact, path)",
        )
        .where("path IS NOT NULL")
    )
