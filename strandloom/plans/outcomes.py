"""Run the short-read and hybrid workflows on delivered files and summarize the outcome for each isolate."""

from pyspark.sql import DataFrame

from strandloom import layout
from strandloom.functions.sql import exprs, union_all
from strandloom.plans import assembly, ingest
from strandloom.scaling.concurrency import run_concurrently
from strandloom.schemas import ISOLATE_KEY, TARGET_KEY
from strandloom.sources.deliveries import Delivery
from strandloom.sources.folders import Folder, Location


def assemble_delivery(
    delivery: Delivery,
    drafts: DataFrame | None,
    project_dir: Location,
    reads_dir: str = layout.READS_DIR,
    results_dir: str = layout.RESULTS_DIR,
    bridge: bool = False,
) -> DataFrame:
    """Run both workflows and return the `status`, yield and assembly path per isolate and assembly type.

    An isolate with a missing read file gets the status `missing_files`, and its existing results are preserved.
    Rejected sample sheets, missing files and invalid records are reported in the project directory.
    """
    sheets = ingest.load_sample_sheets(delivery, project_dir)
    reads = ingest.load_changed_reads(delivery, project_dir, sheets, reads_dir)
    files_by_isolate = reads.files.where("version IS NOT NULL").groupBy(*ISOLATE_KEY)
    has_files = (
        "(n_short = 2 AND (n_long = 1 OR assembly_type = 'short')) IS TRUE AS has_files"
    )
    sheets = sheets.join(
        files_by_isolate.agg(
            *exprs("count_if(mate > 0) AS n_short", "count_if(mate = 0) AS n_long")
        ),
        ISOLATE_KEY,
        "left",
    ).selectExpr("* EXCEPT (n_short, n_long)", has_files)
    # Keep rows with a null isolate key so that the workflows can report them.
    runnable = sheets.where("has_files OR library_id IS NULL OR sample IS NULL").drop(
        "has_files"
    )

    results_folder = Folder.at(project_dir).resolve(results_dir)
    options = assembly.HybridOptions(with_graph=True, results_name=results_dir)
    short_contigs, hybrid_contigs = run_concurrently(
        sheets.sparkSession,
        lambda: assembly.short_assembly(runnable, reads.short, results_folder, bridge),
        lambda: assembly.hybrid_assembly(
            runnable, reads.short, reads.long, drafts, results_folder, options
        ),
    )
    contigs = union_all(
        short_contigs.withColumn(
            "path", layout.project_path("assembly", "short", results_dir)
        ).selectExpr("*", "'short' AS assembly_type"),
        hybrid_contigs.withColumn(
            "path", layout.project_path("polished", "hybrid", results_dir)
        ).selectExpr(
            "*", "'hybrid' AS assembly_type", "consensus_length AS contig_length"
        ),
    )
    assembly_stats = contigs.groupBy(
        *TARGET_KEY, "status", "clean_pairs", "kept_long_reads"
    ).agg(
        *exprs(
            "count(contig_length) AS n_contigs",
            "zeroifnull(sum(contig_length)) AS assembly_bases",
            "max(nvl2(contig_length, path, NULL)) AS assembly_path",
        )
    )
    skipped_targets = (
        sheets.where("NOT has_files")
        .selectExpr(*TARGET_KEY, "'missing_files' AS status")
        .dropna()
        .distinct()
    )
    return union_all(assembly_stats, skipped_targets)
