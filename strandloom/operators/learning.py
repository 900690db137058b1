"""Models that flag mislabelled runs, miscalibrated base qualities and spurious contigs.

All three are logistic regressions on coarse features. Examples with identical features are first aggregated
into weighted rows, so the training table stays small regardless of the number of examples.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, unwrap_udt

from strandloom.functions.sequences import slice_bases, count_gc
from strandloom.functions.sql import exprs
from strandloom.kernels.reads import PHRED_OFFSET
from strandloom.operators.consensus import ConsensusPipeline
from strandloom.operators.pileup import clip_to_tiles, with_draft_bases, within_contigs
from strandloom.scaling.checkpoints import checkpoint, checkpoint_with_aggregate
from strandloom.scaling.skew import attach
from strandloom.schemas import CONTIG_KEY, DRAFT_KEY

LONG_READ_PLATFORMS = ("OXFORD_NANOPORE", "PACBIO_SMRT")


def with_predicted_probability(
    df: DataFrame,
    features: Sequence[str],
    positive_weight: str,
    negative_weight: str,
    penalty: float = 1e-3,
) -> DataFrame:
    """Fit a weighted logistic regression and add the predicted `probability` of the positive class.

    `positive_weight` and `negative_weight` are SQL expressions for the number of examples of each class in a row.
    `features` are SQL expressions: strings for categorical features, doubles for numeric ones. Their combined
    cardinality must be low. If either class has no examples, the probability is 0.5.
    """
    feature_cols = [f"feature_{i}" for i in range(len(features))]
    featurized = checkpoint(
        df.selectExpr(
            "*", *(f"{sql} AS {name}" for sql, name in zip(features, feature_cols))
        )
    )
    training_df, n_classes = checkpoint_with_aggregate(
        featurized.selectExpr(
            *feature_cols,
            f"stack(2, 1D, bigint({positive_weight}), 0D, bigint({negative_weight})) AS (label, weight)",
        )
        .where("weight > 0")
        .groupBy(*feature_cols, "label")
        .agg(expr("sum(weight) AS weight"))
        .sortWithinPartitions(*feature_cols, "label"),
        "max(label) - min(label) + 1",
    )
    if n_classes != 2:
        return featurized.drop(*feature_cols).withColumn("probability", lit(0.5))
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=4096
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=25, tol=1e-4
    )
    model = estimator.fit(hasher.transform(training_df))
    # Score with a SQL expression: the model references the session, which cannot be serialized to tasks.
    coefficients = (
        f"from_json('{model.coefficients.toArray().tolist()}', 'array<double>')"
    )
    terms = f"zip_with(vector.indices, vector.values, (index, value) -> {coefficients}[index] * value)"
    logit = (
        f"aggregate({terms}, double({model.intercept}), (total, term) -> total + term)"
    )
    # Round to mask floating-point noise from the nondeterministic order in which partial gradients are summed.
    return (
        hasher.transform(featurized)
        .withColumn("vector", unwrap_udt("features"))
        .selectExpr(*df.columns, f"round(1 / (1 + exp(-{logit})), 7) AS probability")
    )


def learn_long_read_runs(runinfo: DataFrame) -> DataFrame:
    """Predict whether each SINGLE-layout run contains long reads, using its size metrics, not its platform label."""
    latest_record = "max_by(struct(library_layout, platform, spots, bases, size_mb, library_strategy), (export_id, row_ord))"
    runs = (
        runinfo.where("run IS NOT NULL")
        .groupBy("run")
        .agg(expr(f"{latest_record} AS latest"))
        .select("run", "latest.*")
        .where("library_layout = 'SINGLE'")
        .selectExpr(
            "*",
            f"platform IN {LONG_READ_PLATFORMS} AS is_long",
            "right(run, 1) IN ('0', '5') AS held_out",
        )
    )
    read_length = "coalesce(try_divide(nullif(bases, 0), spots), try_divide(size_mb * 1.5e6, spots))"
    features = [
        _bin_sql(f"log2({read_length})"),
        _bin_sql("log2(spots)"),
        _bin_sql("2 * log2(try_divide(size_mb * 1e6, bases))"),
        "string(pmod(hash(library_strategy), 64))",
    ]
    return with_predicted_probability(
        runs, features, "is_long AND NOT held_out", "NOT is_long AND NOT held_out"
    ).selectExpr(
        "run",
        "is_long",
        "held_out",
        "probability AS long_probability",
        "probability >= 0.5 AS predicted_long",
    )


def learn_base_error_rates(placements: DataFrame, contigs: DataFrame) -> DataFrame:
    """Estimate the mismatch rate by mate, reported quality and sequencing cycle from ungapped primary alignments."""
    ungapped = placements.where(
        r"""usable AND kind = 'primary' AND cigar RLIKE r'\A[0-9]+M\z'
            AND record.qual != '*' AND length(record.qual) = length(seq)"""
    ).selectExpr(
        *CONTIG_KEY,
        "mate",
        "start_pos",
        "end_pos",
        "strand",
        "seq",
        "record.qual",
        "line_no % 5 = 0 AS held_out",
    )
    mismatch_counts = (
        with_draft_bases(
            clip_to_tiles(within_contigs(ungapped, contigs), "start_pos", "end_pos"),
            contigs,
        )
        .selectExpr(
            "*",
            "explode(sequence(int(first - start_pos), int(last - start_pos))) AS at",
        )
        .select(
            *exprs(
                "mate",
                "held_out",
                "int(if(strand = '+', at, end_pos - start_pos - 1 - at) div 10) AS cycle_bin",
            ),
            expr(f"ascii(substr(qual, at + 1, 1)) - {PHRED_OFFSET} AS base_quality"),
            slice_bases("seq", "at", "1").alias("base"),
            slice_bases("draft", "start_pos + at - first", "1").alias("draft_base"),
        )
        .where("base != 'N'")
        .groupBy("mate", "base_quality", "cycle_bin")
        .agg(
            *exprs(
                "count_if(NOT held_out) AS train_bases",
                "count_if(NOT held_out AND base != draft_base) AS train_mismatches",
                "count_if(held_out) AS held_out_bases",
                "count_if(held_out AND base != draft_base) AS held_out_mismatches",
            )
        )
    )
    features = [
        "double(mate)",
        "double(base_quality)",
        "pow(base_quality, 2)",
        "double(cycle_bin)",
    ]
    predictions = with_predicted_probability(
        mismatch_counts,
        features,
        "train_mismatches",
        "train_bases - train_mismatches",
        penalty=1e-6,
    )
    return predictions.selectExpr(
        "* EXCEPT (probability)",
        "least(greatest(probability, 1e-7), 1 - 1e-7) AS error_rate",
    )


def learn_spurious_contigs(consensus: ConsensusPipeline) -> DataFrame:
    """Predict the probability that clustering rejects each retained contig, using only features of its own draft."""
    contigs = consensus.kept.withColumn("gc", count_gc("seq")).drop("seq")
    draft_stats = contigs.groupBy(*DRAFT_KEY).agg(
        *exprs(
            "max(struct(contig_length, depth, circular)) AS longest",
            "sum(gc) / sum(contig_length) AS draft_gc",
            "count_if(circular) AS n_circular",
            "count(*) AS n_contigs",
        )
    )
    labelled = (
        attach(contigs, draft_stats, DRAFT_KEY)
        .join(consensus.verdicts, CONTIG_KEY)
        .selectExpr("*", "NOT qc_pass AS spurious", "subset = '04' AS held_out")
    )
    contig_category = "concat_ws(' ', circular, contig_length = longest.contig_length, longest.circular, n_circular > 0)"
    features = [
        f"concat({contig_category}, ' ', least(n_contigs, 5))",
        "concat(pmod(hash(assembler), 256), ' ', circular)",
        f"concat(circular, {_bin_sql('2 * log2(contig_length)')})",
        f"concat(circular, {_bin_sql('2 * log2(contig_length / longest.contig_length)')})",
        _bin_sql("2 * log2(try_divide(depth, longest.depth))"),
        _bin_sql("20 * abs(gc / contig_length - draft_gc)"),
    ]
    predictions = with_predicted_probability(
        labelled,
        features,
        "spurious AND NOT held_out",
        "NOT spurious AND NOT held_out",
        1e-2,
    )
    return predictions.selectExpr(
        *CONTIG_KEY, "spurious", "held_out", "probability AS spurious_probability"
    )


def _bin_sql(numeric_expr: str) -> str:
    """Return SQL that bins a numeric expression into a category: the nearest integer, or `unknown` if null."""
    return f"coalesce(string(round({numeric_expr})), 'unknown')"
