"""Build a consensus from each isolate's draft assemblies and compute its metrics."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from strandloom import __version__, layout
from strandloom.functions.sql import exprs
from strandloom.operators import clustering, resolution
from strandloom.operators.drafts import prepare_drafts
from strandloom.operators.long_qc import length_stats
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.concurrency import run_concurrently
from strandloom.scaling.skew import attach, spread, with_row_number
from strandloom.schemas import CLUSTER_KEY, CONTIG_KEY, DRAFT_KEY, ISOLATE_KEY

CLUSTER_METRIC_COLUMNS = [
    "untrimmed_cluster_size",
    "untrimmed_cluster_distance",
    "trimmed_cluster_size",
    "trimmed_cluster_median",
    "trimmed_cluster_mad",
]


class ConsensusPipeline:
    """Pipeline stages from draft contigs to consensus contigs. Each is computed once, on first access."""

    def __init__(self, drafts: DataFrame):
        self.drafts = drafts

    @cached_property
    def prepared(self) -> DataFrame:
        """Deduplicated, well-formed contigs with weights. `kept` is false for low-depth contigs."""
        return checkpoint(prepare_drafts(self.drafts).drop("header"))

    @cached_property
    def kept(self) -> DataFrame:
        """Contigs that pass the depth filter, with duplicate sequences marked."""
        return checkpoint(
            clustering.find_duplicate_contigs(self.prepared.where("kept"))
        )

    @cached_property
    def overlaps(self) -> DataFrame:
        """Shared k-mer counts for pairs of depth-filtered contigs."""
        return checkpoint(clustering.contig_overlaps(self.kept))

    @cached_property
    def members(self) -> DataFrame:
        """Depth-filtered contigs with `cluster_id` added and `seq` dropped."""
        return checkpoint(
            clustering.single_linkage(self.kept.drop("seq"), self.overlaps)
        )

    @cached_property
    def clusters(self) -> DataFrame:
        """All clusters with their QC results."""
        return checkpoint(clustering.qc_clusters(self.members, self.overlaps))

    @cached_property
    def verdicts(self) -> DataFrame:
        """The cluster assignment and cluster QC result of each depth-filtered contig."""
        return self.members.join(self.clusters, CLUSTER_KEY).select(
            *CONTIG_KEY, "cluster_id", "qc_pass", "fail_reason"
        )

    @cached_property
    def trimmed(self) -> DataFrame:
        """Trimmed contigs of the clusters that pass QC. `kept` is false for length outliers."""
        passing_contigs = self.verdicts.where("qc_pass").select(
            *CONTIG_KEY, "cluster_id"
        )
        return resolution.trim_contigs(
            spread(self.prepared, *CONTIG_KEY).join(
                passing_contigs.hint("merge"), CONTIG_KEY
            )
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """One sequence per passing cluster."""
        return resolution.resolve_clusters(self.trimmed)

    @cached_property
    def contigs(self) -> DataFrame:
        """Consensus contigs: each isolate's resolved clusters, numbered by descending length."""
        with_lengths = self.resolved.selectExpr(
            *CLUSTER_KEY,
            "seq",
            "bigint(octet_length(seq)) AS contig_length",
            "circular",
            "resolved",
        )
        numbered = with_row_number(
            with_lengths, ISOLATE_KEY, [desc("contig_length"), "cluster_id"], "number"
        )
        return numbered.selectExpr(
            *ISOLATE_KEY,
            "int(number) AS contig_no",
            "* EXCEPT (library_id, sample, number)",
        )

    @cached_property
    def cluster_stats(self) -> DataFrame:
        """`CLUSTER_METRIC_COLUMNS` per passing cluster, plus its contig pair count `n_pairs` and `summed_distance`."""
        trimmed_stats = resolution.length_spread(
            self.trimmed.where("kept")
        ).withColumnRenamed("n_contigs", "n_kept")
        # Pairs with no shared k-mers have no overlap row and count as distance 1.
        return (
            self.clusters.join(trimmed_stats, CLUSTER_KEY)
            .join(
                clustering.intra_cluster_distances(self.members, self.overlaps),
                CLUSTER_KEY,
                "left",
            )
            .fillna(0, ["n_sharing", "widest", "summed"])
            .selectExpr("*", "n_contigs * (n_contigs - 1) div 2 AS n_pairs")
            .selectExpr(
                *CLUSTER_KEY,
                "n_contigs AS untrimmed_cluster_size",
                "if(n_sharing < n_pairs, 1D, widest) AS untrimmed_cluster_distance",
                "n_kept AS trimmed_cluster_size",
                "median AS trimmed_cluster_median",
                "mad AS trimmed_cluster_mad",
                "n_pairs",
                "summed + (n_pairs - n_sharing) AS summed_distance",
            )
        )


def consensus_metrics(pipeline: ConsensusPipeline) -> DataFrame:
    """Compute clustering, trimming and assembly metrics for each isolate that has a consensus."""
    # Access `trimmed` first so that the two concurrent branches do not both compute it.
    contigs, cluster_stats = run_concurrently(
        pipeline.trimmed.sparkSession,
        lambda: pipeline.contigs,
        lambda: checkpoint(pipeline.cluster_stats),
    )
    qc_summary = pipeline.clusters.groupBy(*ISOLATE_KEY).agg(
        *exprs(
            "count_if(NOT qc_pass) AS failed",
            "sum(if(qc_pass, n_contigs, 0)) / sum(n_contigs) AS passing_share",
        )
    )
    return (
        contigs.join(cluster_stats, CLUSTER_KEY)
        .groupBy(*ISOLATE_KEY)
        .agg(
            *exprs(
                "count(*) AS passed",
                "zeroifnull(try_divide(double(sum(summed_distance)), sum(n_pairs))) AS mean_distance",
                f"sort_array(collect_list(struct(contig_no, {', '.join(CLUSTER_METRIC_COLUMNS)}))) AS clusters",
                "sum(contig_length) AS bases",
                "every(resolved) AS resolved",
            )
        )
        .join(qc_summary, ISOLATE_KEY)
        .selectExpr(
            *ISOLATE_KEY,
            "passed AS pass_cluster_count",
            "failed AS fail_cluster_count",
            "passing_share * (1 - mean_distance) AS overall_clustering_score",
            *(f"clusters.{name} AS {name}" for name in CLUSTER_METRIC_COLUMNS),
            "bases AS consensus_assembly_bases",
            "passed AS consensus_assembly_unitigs",
            "resolved AS consensus_assembly_fully_resolved",
        )
    )


def assembly_metrics(
    metrics: DataFrame,
    long_read_qc: DataFrame,
    run_date: date | None = None,
    results_dir: str = layout.RESULTS_DIR,
) -> DataFrame:
    """Build the 20-column metrics row for each assembly from `consensus_metrics` and the long-read QC results."""
    read_stats = length_stats(
        long_read_qc.where("status = 'kept'"), ISOLATE_KEY, "read_length"
    )
    return (
        metrics.join(read_stats, ISOLATE_KEY, "left")
        .withColumn("path", layout.project_path("polished", "hybrid", results_dir))
        .selectExpr(
            "path",
            "zeroifnull(n) AS input_read_count",
            "zeroifnull(bases) AS input_read_bases",
            "n50 AS input_read_n50",
            *(name for name in metrics.columns if name not in ISOLATE_KEY),
            *ISOLATE_KEY,
            f"'{run_date or date.today():%Y%m%d}' AS assembly_date",
            f"'strandloom {__version__}' AS assembler",
            "'hybrid' AS assembly_type",
        )
    )


def assembler_scorecard(pipeline: ConsensusPipeline) -> DataFrame:
    """Count contigs by filtering outcome, and complete drafts, for each assembler across the cohort."""
    contig_usage = pipeline.trimmed.selectExpr(
        *CONTIG_KEY, "cluster_id", "trim_kind", "kept AS used"
    )
    outcomes = {
        "low_depth_contigs": "NOT kept",
        "failed_cluster_contigs": "kept AND used IS NULL",
        "outlier_contigs": "NOT used",
        "used_contigs": "used",
    }
    per_draft = (
        pipeline.prepared.join(contig_usage, CONTIG_KEY, "left")
        .groupBy(*DRAFT_KEY)
        .agg(
            *exprs(
                "count(*) AS n_contigs",
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in outcomes.items()
                ),
                "count_if(used AND trim_kind != 'none') AS trimmed_contigs",
                "count(DISTINCT if(used, cluster_id, NULL)) AS n_served",
            )
        )
    )
    passing_counts = (
        pipeline.clusters.where("qc_pass")
        .groupBy(*ISOLATE_KEY)
        .agg(expr("count(*) AS n_passing"))
    )
    return (
        attach(per_draft, passing_counts, ISOLATE_KEY, "left")
        .groupBy("assembler")
        .agg(
            *exprs(
                "count(*) AS n_drafts",
                *(f"sum({name}) AS {name}" for name in ["n_contigs", *outcomes]),
                "sum(used_contigs) / sum(n_contigs) AS used_share",
                "sum(trimmed_contigs) AS trimmed_contigs",
                "count_if(n_served = n_passing) AS complete_drafts",
            )
        )
    )
