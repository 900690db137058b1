"""Filtering, summary statistics and subsampling for long reads.

Reads are ranked on a narrow projection of length and score. Sequences are shuffled only to fetch the passing reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    octet_length,
    percentile_approx,
    when,
    xxhash64,
)

from strandloom.functions.sequences import is_well_formed_read, quality_sum
from strandloom.functions.sql import exprs
from strandloom.operators.kmers import SOLID_COUNT, kmer_counts
from strandloom.scaling.skew import attach, with_row_number, with_exclusive_cumsum
from strandloom.schemas import ISOLATE_KEY, LONG_READ_KEY

MIN_LENGTH = 1000
KEEP_PERCENT = 95
MIN_SUBSET_DEPTH = 25
# Read length at which the score reaches half of its asymptotic maximum for a given mean quality.
_HALF_SCORE_LENGTH = 5000


def compute_read_metrics(long_reads: DataFrame) -> DataFrame:
    """Return the `read_length`, summed `quality` and `score` of each distinct well-formed read."""
    length = when(is_well_formed_read(), octet_length("seq").cast("bigint"))
    return (
        long_reads.select(
            *LONG_READ_KEY,
            length.alias("read_length"),
            quality_sum("qual").alias("quality"),
        )
        .dropDuplicates(LONG_READ_KEY)
        .where("read_length IS NOT NULL")
        .selectExpr(
            "*", f"1000 * quality div (read_length + {_HALF_SCORE_LENGTH}) AS score"
        )
    )


def with_long_read_qc_status(
    long_reads: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_percent: int = KEEP_PERCENT,
) -> DataFrame:
    """Return each read's metrics with a QC `status`: too_short, kept, or low_score.

    An isolate's top-scoring reads are kept until they reach `keep_percent` of its total bases, which include
    those of too_short reads.
    """
    order_by = [col("read_length") < min_length, desc("score"), "read_id"]
    ranked = with_exclusive_cumsum(
        compute_read_metrics(long_reads),
        ISOLATE_KEY,
        order_by,
        "read_length",
        "better_bases",
    )
    totals = ranked.groupBy(*ISOLATE_KEY).agg(expr("sum(read_length) AS all_bases"))
    return attach(ranked, totals, ISOLATE_KEY).selectExpr(
        "* EXCEPT (better_bases, all_bases)",
        f"""CASE WHEN read_length < {min_length} THEN 'too_short'
                 WHEN 100 * better_bases < {keep_percent} * all_bases THEN 'kept'
                 ELSE 'low_score' END AS status""",
    )


def select_passing_reads(
    long_reads: DataFrame, qc_results: DataFrame | None = None
) -> DataFrame:
    """Return the reads that pass QC, unmodified. Pass `qc_results` to avoid recomputing the QC status."""
    qc_results = (
        with_long_read_qc_status(long_reads) if qc_results is None else qc_results
    )
    passing_keys = (
        qc_results.where("status = 'kept'").select(*LONG_READ_KEY).hint("merge")
    )
    return (
        long_reads.dropDuplicates(LONG_READ_KEY)
        .join(passing_keys, LONG_READ_KEY)
        .select(*LONG_READ_KEY, "seq", "qual")
    )


def length_stats(
    df: DataFrame, keys: Sequence[str], length_col: str, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `bases`, `n50` and `longest` of `length_col` per group, plus the sum of each of `sum_cols`.

    The window function runs over a length histogram rather than the input rows. Null lengths are ignored.
    """
    sum_exprs = [f"sum({name}) AS {name}" for name in sum_cols]
    partition_sql = f"PARTITION BY {', '.join(keys)}"
    return (
        df.groupBy(*keys, length_col)
        .agg(
            *exprs(
                f"count({length_col}) AS n", f"sum({length_col}) AS bases", *sum_exprs
            )
        )
        .selectExpr(
            "*",
            f"2 * sum(bases) OVER ({partition_sql} ORDER BY {length_col} DESC) >= sum(bases) OVER ({partition_sql}) AS half",
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(n) AS n",
                "zeroifnull(sum(bases)) AS bases",
                f"max(if(half, {length_col}, NULL)) AS n50",
                f"max({length_col}) AS longest",
                *sum_exprs,
            )
        )
    )


def long_read_stats(qc_results: DataFrame) -> DataFrame:
    """Compute read count, total bases, N50 and mean quality per isolate, before and after filtering."""
    in_stage = "stage = 'before' OR status = 'kept'"
    reads_by_stage = qc_results.selectExpr(
        "*", "explode(array('before', 'after')) AS stage"
    ).selectExpr(
        *ISOLATE_KEY,
        "stage",
        f"if({in_stage}, read_length, NULL) AS length",
        f"if({in_stage}, quality, NULL) AS quality",
    )
    return length_stats(
        reads_by_stage, [*ISOLATE_KEY, "stage"], "length", ["quality"]
    ).selectExpr(
        *ISOLATE_KEY,
        "stage",
        "n AS read_count",
        "bases AS read_bases",
        "n50 AS read_n50",
        "longest AS longest_read",
        "try_divide(quality, bases) AS mean_quality",
    )


def approx_read_length_quantiles(
    long_reads: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Per library, count reads below `min_length` and approximate length percentiles (relative rank error 0.0001)."""
    percentiles = [10, 50, 90, 99]
    return (
        compute_read_metrics(long_reads)
        .groupBy("library_id")
        .agg(
            *exprs(
                "count(*) AS n_reads",
                f"count_if(read_length < {min_length}) AS under_minimum_reads",
            ),
            percentile_approx(
                "read_length", [percentile / 100 for percentile in percentiles]
            ).alias("lengths"),
        )
        .selectExpr(
            "* EXCEPT (lengths)",
            *(f"lengths[{i}] AS length_p{p}" for i, p in enumerate(percentiles)),
        )
    )


def estimate_genome_size(passing_reads: DataFrame) -> DataFrame:
    """Estimate each isolate's genome size as its number of solid k-mers, and compute the depth of its passing reads.

    `passing_reads` is scanned several times, so it should be materialized.
    """
    solid_counts = (
        kmer_counts(passing_reads, ISOLATE_KEY, min_count=SOLID_COUNT)
        .groupBy(*ISOLATE_KEY)
        .agg(expr("count(*) AS solid"))
    )
    return (
        passing_reads.groupBy(*ISOLATE_KEY)
        .agg(*exprs("count(*) AS read_count", "sum(octet_length(seq)) AS read_bases"))
        .join(solid_counts, ISOLATE_KEY, "left")
        .selectExpr(
            *ISOLATE_KEY,
            "zeroifnull(solid) AS genome_size",
            "read_count",
            "read_bases",
            "read_bases / solid AS depth",
        )
    )


def too_shallow(
    genome_sizes: DataFrame, min_depth: int = MIN_SUBSET_DEPTH
) -> DataFrame:
    """Return the isolates that `subsample_reads` skips because their depth is null or below `min_depth`."""
    return genome_sizes.where(f"(depth >= {min_depth}) IS NOT TRUE")


def subsample_reads(
    passing_reads: DataFrame,
    genome_sizes: DataFrame,
    n_subsets: int = 4,
    seed: int = 0,
    min_depth: int = MIN_SUBSET_DEPTH,
) -> DataFrame:
    """Assign each isolate's reads to `n_subsets` subsets: evenly spaced, wraparound slices of one random permutation.

    Subset depth grows logarithmically with isolate depth, so deeply sequenced isolates get nearly disjoint subsets.
    """
    target_depth = f"{min_depth} / 2 * log2(4 * depth / {min_depth})"
    subset_sizes = genome_sizes.where(f"depth >= {min_depth}").selectExpr(
        *ISOLATE_KEY,
        "read_count",
        f"greatest(1, least(read_count, floor(read_count * ({target_depth}) / depth + 0.5))) AS subset_size",
    )
    order_by = [xxhash64(lit(seed), "read_id"), "read_id"]
    ranked = with_row_number(
        passing_reads.select(*LONG_READ_KEY),
        ISOLATE_KEY,
        order_by,
        "read_rank",
        first=0,
    )
    return (
        attach(ranked, subset_sizes, ISOLATE_KEY)
        .selectExpr("*", f"explode(sequence(0, {n_subsets - 1})) AS turn")
        .where(
            f"pmod(read_rank - turn * read_count div {n_subsets}, read_count) < subset_size"
        )
        .selectExpr(
            *ISOLATE_KEY,
            "format_string('%02d', turn + 1) AS subset",
            "read_rank",
            "subset_size",
            "read_id",
        )
    )


def subset_reads(passing_reads: DataFrame, subsets: DataFrame) -> DataFrame:
    """Join subset assignments to their reads, including the sequences."""
    return passing_reads.join(subsets.hint("merge"), LONG_READ_KEY)
