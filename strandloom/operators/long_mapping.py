"""End-to-end mapping of long reads to their isolate's contigs, including across the origin of circular contigs.

A join on exact seed matches finds candidate diagonals between a read and a contig. A contig window is fetched only for
the best-supported diagonal bands; both read ends are then aligned within it and the edit distance is computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, when

from strandloom.functions.headers import is_circular
from strandloom.functions.sequences import (
    slice_bases,
    concat_in_order,
    reverse_complement,
    split_into_tiles,
)
from strandloom.functions.sql import exprs
from strandloom.kernels.edits import count_edits
from strandloom.kernels.read_ends import INNER_BASES, find_spans
from strandloom.operators.alignment import SEED_LENGTH, TILE_BASES, seed_rows
from strandloom.operators.pileup import clip_to_tiles, with_draft_bases
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import attach, measure, spread
from strandloom.schemas import CONTIG_KEY, ISOLATE_KEY, LONG_READ_KEY

_SEED_STRIDE = 11
# Maximum gap between adjacent diagonals in a band. Every band with at least a third of the seed support of the
# read's best band is aligned, because seeds alone cannot distinguish the copies of a repeat.
_BAND_GAP = 48


def map_long_reads(
    reads: DataFrame, contigs: DataFrame, max_edit_percent: int = 20
) -> DataFrame:
    """Return each read with its best alignment within `max_edit_percent` edits, or with nulls if it is unmapped.

    Both inputs must be deduplicated, well-formed and upper-case. If a contig's `header` marks it as circular,
    `end_pos` may exceed its length. `edit_distance` is exact for the reported span; N always counts as a mismatch.
    """
    row_id_sql = "monotonically_increasing_id() AS number"
    reads = checkpoint(
        spread(reads, *LONG_READ_KEY).selectExpr(*LONG_READ_KEY, "seq", row_id_sql)
    )
    contigs = checkpoint(
        contigs.withColumn("is_ring", is_circular("header")).selectExpr("*", row_id_sql)
    )

    candidate_sql = "struct(read, window, start - window_start, end - window_start, head, tail, slack)"
    max_edits_sql = "int(read_length * {} div 100)".format
    edit_distance = arrow_udf(count_edits, "bigint")(
        "marked", "text", expr(max_edits_sql(max_edit_percent))
    )
    # Marked nondeterministic so that the optimizer does not re-evaluate the UDF in a filter.
    find_spans_udf = arrow_udf(
        find_spans, "start bigint, end bigint"
    ).asNondeterministic()
    best_alignments = (
        _with_contig_windows(_find_candidate_bands(reads, contigs), contigs)
        .join(reads.select("number", "seq").hint("merge"), "number")
        .withColumn(
            "read",
            when(col("strand") == "+", col("seq")).otherwise(reverse_complement("seq")),
        )
        .withColumn("span", find_spans_udf(expr(candidate_sql)))
        .withColumn(
            "text", slice_bases("window", "span.start", "span.end - span.start")
        )
        .selectExpr(
            "*",
            "replace(read, 'N', '?') AS marked",
            "pmod(window_start + span.start, length) AS start_pos",
        )
        .withColumn("edit_distance", edit_distance)
        .selectExpr("*", "start_pos + length(text) AS end_pos")
        .groupBy("number")
        .agg(
            expr(
                "min((edit_distance IS NULL, edit_distance, contig_id, strand, start_pos, end_pos)) AS best"
            )
        )
    )
    return (
        reads.selectExpr(
            *LONG_READ_KEY, "number", "bigint(octet_length(seq)) AS read_length"
        )
        .join(best_alignments, "number", "left")
        .selectExpr(
            "* EXCEPT (best)",
            f"if(best.edit_distance <= {max_edits_sql(max_edit_percent)}, best, NULL) AS best",
        )
        .select(*LONG_READ_KEY, "read_length", "best.*")
        .select(
            *LONG_READ_KEY,
            "read_length",
            "contig_id",
            "strand",
            "start_pos",
            "end_pos",
            "edit_distance",
        )
    )


def _find_candidate_bands(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """Return the best-supported bands per read `number`, with `start` and `end` estimated from the outermost seeds."""
    wrapped_seq = f"if(is_ring, seq || left(repeat(left(seq, {SEED_LENGTH}), {SEED_LENGTH}), {SEED_LENGTH - 1}), seq)"
    tiles = contigs.select(
        *ISOLATE_KEY,
        "number",
        split_into_tiles(wrapped_seq, TILE_BASES, SEED_LENGTH - 1),
    )
    seed_index = seed_rows(
        tiles.withColumnRenamed("tile", "seq"),
        ISOLATE_KEY,
        SEED_LENGTH,
        1,
        f"tile_no * {TILE_BASES}",
    )
    seed_index = seed_index.selectExpr(
        "seed", "number AS contig_no", "before AS pos", "is_canonical AS as_given"
    )
    contig_metadata = measure(
        contigs.selectExpr(
            "number AS contig_no", *CONTIG_KEY, "is_ring", "octet_length(seq) AS length"
        )
    )
    diagonal_window = "OVER (PARTITION BY number, contig_no, strand ORDER BY diagonal)"
    return (
        seed_rows(reads, ISOLATE_KEY, SEED_LENGTH, _SEED_STRIDE)
        .join(seed_index.hint("merge"), "seed")
        .selectExpr("*", "if(is_canonical = as_given, '+', '-') AS strand")
        .selectExpr(
            "*",
            "if(strand = '+', before, after) AS offset",
            f"before + {SEED_LENGTH} + after AS read_length",
        )
        .transform(attach, contig_metadata, ["contig_no"])
        .selectExpr(
            "*", "if(is_ring, pmod(pos - offset, length), pos - offset) AS diagonal"
        )
        .groupBy(
            "number", "read_length", *contig_metadata.rows.columns, "strand", "diagonal"
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "min(offset) AS head",
                f"read_length - {SEED_LENGTH} - max(offset) AS tail",
            )
        )
        .transform(spread, "number")
        .selectExpr(
            "*", f"diagonal - lag(diagonal) {diagonal_window} > {_BAND_GAP} AS is_apart"
        )
        .selectExpr("*", f"count_if(is_apart) {diagonal_window} AS band")
        .groupBy(
            "number", "read_length", *contig_metadata.rows.columns, "strand", "band"
        )
        .agg(
            *exprs(
                # Cap support by the read span covered, since a seed in a tandem repeat hits many diagonals.
                f"least(sum(n), (read_length - min(head) - min(tail)) div {_SEED_STRIDE}) AS support",
                "min(head) AS head",
                "min(tail) AS tail",
                "min_by(diagonal, (head, -n, diagonal)) AS start",
                "min_by(diagonal, (tail, -n, diagonal)) + read_length AS end",
                f"least(max(diagonal) - min(diagonal), read_length) + {_BAND_GAP} AS slack",
            )
        )
        .selectExpr("*", "max(support) OVER (PARTITION BY number) AS best_support")
        .where("3 * support >= best_support")
    )


def _with_contig_windows(bands: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add the contig `window` covering all candidate read ends. It begins at `window_start` and may wrap the origin."""
    lower_bound = f"start - slack - (head + {INNER_BASES}) div 5"
    upper_bound = f"end + slack + (tail + {INNER_BASES}) div 5"
    windows = bands.selectExpr(
        "*",
        f"if(is_ring, {lower_bound}, greatest({lower_bound}, 0)) AS window_start",
        f"least(if(is_ring, NULL, length), {upper_bound}, {lower_bound} + 4 * read_length) AS window_end",
    ).where("window_start < window_end")
    segments = windows.selectExpr(
        "*",
        "explode(sequence(floor(window_start / length), floor((window_end - 1) / length))) AS lap",
    ).selectExpr(
        "*",
        "greatest(window_start - lap * length, 0) AS low",
        "least(window_end - lap * length, length) AS high",
    )
    tile_slices = with_draft_bases(clip_to_tiles(segments, "low", "high"), contigs)
    return (
        spread(tile_slices, "number")
        .groupBy(*windows.columns)
        .agg(concat_in_order("draft", "lap, first").alias("window"))
    )
