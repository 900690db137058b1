"""The suffix array of many sequences of integers and its longest common prefixes, in built-in functions alone.

It is built by prefix doubling with discarding (Manber and Myers 1993; Dementiev et al. 2008). Each level names the
distinct prefixes of one width in their sorted order, and the next level sorts pairs of those names.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    bit_xor,
    bool_or,
    col,
    collect_list,
    desc,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    reverse,
    row_number,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from strandloom.llm.storage import stored, materialize_with_aggregate, with_rank


class SuffixArray(NamedTuple):
    """Equal suffixes share one entry, so a crowd of copies weighs no more than one of them.

    `suffixes` has the input rows, each with the `sort_key` of the suffix that starts there. `entries` has each
    `sort_key` with its `rank` from 0, its `length`, and `lcp`, the symbols that it shares with the entry before.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(
    symbols: DataFrame,
    sequence: Sequence[str],
    summaries: Sequence[Column] = (),
    first_width: int = 16,
) -> SuffixArray:
    """Sort the suffixes of `symbols`, which has a `symbol` for each consecutive `position` of each `sequence`.

    `summaries` are aggregates over the rows of an entry, which become its further columns. The first level sorts
    `first_width` symbols at once. A task holds one sequence or one range of distinct keys at a time.
    """
    suffixes, levels = _sort_suffixes(symbols, sequence, first_width)
    distinct = stored(
        suffixes.groupBy("sort_key").agg(F.max("length").alias("length"), *summaries)
    )
    ranked = stored(with_rank(distinct, ["sort_key"], "rank"))
    return SuffixArray(
        suffixes.drop("length"), stored(_with_lcp(ranked, levels, first_width))
    )


def _sort_suffixes(
    symbols: DataFrame, sequence: Sequence[str], width: int
) -> tuple[DataFrame, list[DataFrame]]:
    """The rows with their `sort_key`, and for each level the `key` behind every `name`.

    A sort key lists a suffix's names up to the level at which no different suffix was tied with it any more. A
    sequence leaves the loop once none of its suffixes is tied.
    """
    backwards = Window.partitionBy(*sequence).orderBy(desc("position"))
    whole_suffix = backwards.rowsBetween(Window.unboundedPreceding, 0)
    whole_sequence = backwards.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = {
        "digest": bit_xor(xxhash64("symbol", "length")).over(whole_suffix),
        "key": reverse(
            collect_list("symbol").over(backwards.rowsBetween(1 - width, 0))
        ),
        "sort_key": array().cast("array<bigint>"),
        "was_tied": lit(True),
    }
    active = stored(
        symbols.withColumn("length", row_number().over(backwards)).withColumns(start)
    )
    levels, finished = [], []
    while True:
        buckets = active.groupBy("key").agg(
            (F.min("digest") != F.max("digest")).alias("tied")
        )
        in_order = buckets.orderBy("key").withColumn(
            "name", monotonically_increasing_id()
        )
        names, any_tied = materialize_with_aggregate(in_order, "bool_or(tied)")
        levels.append(names.select("name", "key"))
        extended = when(
            col("was_tied"), array_append("sort_key", col("name"))
        ).otherwise(col("sort_key"))
        named = active.join(names, "key").withColumn("sort_key", extended)
        if not any_tied:
            parts = (
                part.select(*symbols.columns, "length", "sort_key")
                for part in [*finished, named]
            )
            return stored(reduce(DataFrame.union, parts)), levels
        doubled = {
            "key": array_compact(array("name", lag("name", width).over(backwards))),
            "was_tied": col("tied"),
            "goes_on": bool_or("tied").over(whole_sequence),
        }
        marked = stored(named.withColumns(doubled).drop("name", "tied"))
        finished.append(marked.where("NOT goes_on"))
        active = marked.where("goes_on")
        width *= 2


def _with_lcp(
    ranked: DataFrame, levels: list[DataFrame], first_width: int
) -> DataFrame:
    """Add `lcp`. Two neighbours enter at the level where their names part, and descend into the halves that differ."""
    before = ranked.select(
        (col("rank") + 1).alias("rank"), col("sort_key").alias("key_b")
    )
    neighbours = ranked.withColumn("key_a", col("sort_key")).join(
        before, "rank", "left"
    )
    waiting = stored(
        _first_difference(neighbours)
        .withColumnRenamed("n_equal", "level")
        .withColumn("lcp", lit(0))
    )
    pairs = waiting.limit(0)
    for level, names in reversed(list(enumerate(levels))):
        symbols_per_element = first_width << (level - 1) if level else 1
        pairs = (
            pairs.unionByName(waiting.where(col("level") == level))
            .join(names.toDF("a", "key_a"), "a", "left")
            .join(names.toDF("b", "key_b"), "b", "left")
            .transform(_first_difference)
            .withColumn("lcp", col("lcp") + col("n_equal") * symbols_per_element)
            .drop("n_equal")
        )
    return pairs.select(*ranked.columns, "lcp")


def _first_difference(pairs: DataFrame) -> DataFrame:
    """Replace two different arrays by the number `n_equal` of their common first elements and the next, `a` and `b`."""
    equal = zip_with("key_a", "key_b", lambda a, b: a.eqNullSafe(b))
    return (
        pairs.withColumn(
            "n_equal", zeroifnull(array_position(equal, False) - 1).cast("int")
        )
        .withColumns({"a": get("key_a", "n_equal"), "b": get("key_b", "n_equal")})
        .drop("key_a", "key_b")
    )
