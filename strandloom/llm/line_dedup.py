"""Corpus-wide deduplication of repeated runs of lines, using a suffix array over line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from strandloom.llm.columns import bind_once
from strandloom.llm.documents import left_join_lookup, with_struct_fields
from strandloom.llm.storage import stored, with_exclusive_prefix_sum
from strandloom.llm.suffix_array import build_suffix_array

_DOCUMENT_KEY = ["doc_id", "text_hash"]
# Minimum words, characters or occurrences for a single repeated line to count as a duplicate, not a coincidence.
_STANDALONE_THRESHOLDS = (5, 30, 10)


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = 2,
    min_words_alone: int | None = None,
    min_chars_alone: int | None = None,
    min_copies_alone: int | None = None,
) -> DataFrame:
    """Remove from `text` every run of lines that also starts earlier in the corpus, and report the deleted ranges.

    A run is at least `min_lines` lines, or a single line with at least `min_words_alone` words, `min_chars_alone`
    non-whitespace characters, or `min_copies_alone` occurrences in the corpus. These three thresholds default to
    5, 30 and 10. If any of them is set, only those that are set apply.

    Lines are split on `\\n` and compared verbatim. "Earlier" means in a document with a smaller `doc_id`, or at an
    earlier position in the same document, so the first occurrence of every line is kept. Blank lines neither count
    towards a run nor break it, and are removed only when they lie between deleted lines.

    `deleted_runs` lists each deleted range as `start` and `end` line numbers in the original text (zero-based, end
    exclusive), along with `first_doc_id`, the document where the beginning of the range first occurs.
    `n_deleted_lines` is the total number of lines in these ranges.

    Null and empty texts are unchanged, and a duplicate of an entire text becomes empty. Runs have no maximum
    length. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result. Empty input gives empty output. Output columns
    overwrite existing columns of the same name.
    """
    thresholds = (min_words_alone, min_chars_alone, min_copies_alone)
    if any(minimum is not None and minimum < 1 for minimum in (min_lines, *thresholds)):
        raise ValueError(
            "min_lines, min_words_alone, min_chars_alone and min_copies_alone must be at least 1."
        )
    ranges = _merge_overlapping_runs(
        find_duplicate_runs(
            docs,
            min_lines,
            *(thresholds if any(thresholds) else _STANDALONE_THRESHOLDS),
        )
    )
    docs_with_ranges = left_join_lookup(
        docs, stored(ranges), doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    return with_struct_fields(
        docs_with_ranges, _remove_line_ranges(col("deleted_runs"), col("text"))
    )


def find_duplicate_runs(
    docs: DataFrame,
    min_lines: int,
    min_words_alone: int | None,
    min_chars_alone: int | None = None,
    min_copies_alone: int | None = None,
) -> DataFrame:
    """Return all but the first occurrence of each repeated run, as `start` and `end` indices into non-blank lines.

    Adjacent suffix array entries whose longest common prefix (LCP) is long enough form an LCP interval. Its
    suffixes are all the occurrences of one run, and its minimum LCP is how far that run can be extended.
    """
    location = struct(
        col("doc_id").isNull().alias("unnamed"), *_DOCUMENT_KEY, "position"
    )
    aggregates = [
        F.min(location).alias("first"),
        count("*").alias("copies"),
        F.max("stands_alone").alias("stands_alone"),
    ]
    lines = _find_repeated_lines(
        docs, min_words_alone, min_chars_alone, min_copies_alone
    )
    suffixes, entries = build_suffix_array(
        lines, [*_DOCUMENT_KEY, "stretch"], aggregates
    )

    min_run_lengths = array_distinct(
        array(lit(min_lines), when(col("stands_alone"), 1).otherwise(min_lines))
    )
    candidates = entries.withColumn("shortest", explode(min_run_lengths)).where(
        "length >= shortest"
    )
    starts_interval = (col("lcp") < col("shortest")).cast("long")
    members = stored(
        with_exclusive_prefix_sum(
            candidates, ["shortest", "rank"], starts_interval, "opened"
        ).select(
            "sort_key",
            "first",
            "copies",
            (col("opened") + starts_interval).alias("lcp_interval"),
            expr("if(lcp < shortest, length, lcp) AS depth"),
        )
    )
    intervals = stored(
        members.groupBy("lcp_interval")
        .agg(
            F.min("first").alias("first"),
            F.min("depth").alias("depth"),
            F.sum("copies").alias("copies"),
        )
        .where("copies > 1")
    )
    return (
        suffixes.join(
            members.select("sort_key", "lcp_interval").join(intervals, "lcp_interval"),
            "sort_key",
        )
        .where(location != col("first"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "position AS start",
            "position + depth AS end",
            "first.doc_id AS first_doc_id",
        )
    )


def _non_blank_line_indices(lines: Column) -> Column:
    return F.filter(sequence(lit(0), size(lines) - 1), lambda i: lines[i].rlike(r"\S"))


def _has_min_matches(line: Column, pattern: str, min_count: int | None) -> Column:
    return (
        line.rlike(rf"^(?:\s*+{pattern}){{{min_count}}}+") if min_count else lit(False)
    )


def _find_repeated_lines(
    docs: DataFrame,
    min_words: int | None,
    min_chars: int | None,
    min_copies: int | None,
) -> DataFrame:
    """Return lines that occur more than once, with their id as `symbol` and `stands_alone` if any threshold is met.

    Unique lines cannot be part of a repeated run, so each contiguous block of repeated lines (`stretch`) is
    treated as a separate sequence.
    """
    non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    is_long = _has_min_matches(col("line"), r"\S++", min_words) | _has_min_matches(
        col("line"), r"\S", min_chars
    )
    lines = (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(*_DOCUMENT_KEY, posexplode(non_blank_lines).alias("position", "line"))
        .select(
            *_DOCUMENT_KEY,
            "position",
            # Use two hashes, since a single 64-bit hash would produce collisions in a large corpus.
            xxhash64("line").alias("high"),
            xxhash64(lit(1), "line").alias("low"),
            is_long.alias("is_long"),
        )
        .transform(stored)
    )
    location_hash = xxhash64(*_DOCUMENT_KEY, "position")
    frequency_flags = (
        lines.where(~col("is_long") & lit(min_copies is not None))
        .groupBy("high", "low")
        .agg(
            (
                count_distinct(struct(*_DOCUMENT_KEY, "position")) >= lit(min_copies)
            ).alias("is_frequent")
        )
    )
    line_ids = stored(
        lines.groupBy("high", "low")
        .agg((F.min(location_hash) != F.max(location_hash)).alias("recurs"))
        .where("recurs")
        .join(frequency_flags, ["high", "low"], "left")
        .sortWithinPartitions("high", "low")
        .select(
            "high", "low", "is_frequent", monotonically_increasing_id().alias("symbol")
        )
    )
    block_id = col("position") - row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("position")
    )
    return (
        lines.join(line_ids, ["high", "low"])
        .selectExpr(
            *_DOCUMENT_KEY,
            "position",
            "is_long OR is_frequent IS TRUE AS stands_alone",
            "symbol",
        )
        .distinct()
        .withColumn("stretch", block_id)
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent runs into the sorted array `deleted_runs`."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(
            F.min(struct("start", "first_doc_id")).alias("head"),
            F.max("end").alias("end"),
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(
                collect_list(struct("head.start", "end", "head.first_doc_id"))
            ).alias("deleted_runs")
        )
    )


def _remove_line_ranges(ranges: Column, text: Column) -> Column:
    """Return the result struct for `text` with `ranges` removed. `ranges` indexes non-blank lines, or is null if none."""

    def to_original_indices(line_indices: Column) -> Column:
        return transform(
            ranges,
            lambda run: run.withField("start", line_indices[run["start"]]).withField(
                "end", line_indices[run["end"] - 1] + 1
            ),
        )

    def drop_runs(lines: Column, runs: Column) -> Column:
        def build_mask_segment(run: Column, i: Column) -> Column:
            n_kept = run["start"] - zeroifnull(get(runs, i - 1)["end"])
            n_dropped = run["end"] - run["start"]
            return concat(
                array_repeat(lit(True), n_kept), array_repeat(lit(False), n_dropped)
            )

        kept_lines = bind_once(
            flatten(transform(runs, build_mask_segment)),
            lambda keep_mask: F.filter(
                lines, lambda _, i: coalesce(get(keep_mask, i), lit(True))
            ),
        )
        return bind_once(
            kept_lines,
            lambda kept: build_result(
                concat_ws("\n", kept), size(lines) - size(kept), runs
            ),
        )

    def build_result(new_text: Column, n_lines: Column, runs: Column) -> Column:
        n_deleted = n_lines.cast("long").alias("n_deleted_lines")
        return struct(new_text.alias("text"), n_deleted, runs.alias("deleted_runs"))

    def deduplicate_lines(lines: Column) -> Column:
        return bind_once(
            bind_once(_non_blank_line_indices(lines), to_original_indices),
            lambda runs: drop_runs(lines, runs),
        )

    unchanged = build_result(text, lit(0), array())
    return when(
        ranges.isNotNull(), bind_once(split(text, "\n"), deduplicate_lines)
    ).otherwise(unchanged)
