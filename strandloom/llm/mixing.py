"""Mix sources to target weights by shuffling each source and truncating it at an exact word budget."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from strandloom.llm.columns import (
    WORD_PATTERN,
    typed_literal,
    count_words,
    text_or_empty,
)
from strandloom.llm.documents import left_join_lookup
from strandloom.llm.storage import (
    stored,
    materialize_with_aggregate,
    with_rank,
    with_exclusive_prefix_sum,
)
from strandloom.scaling.skew import attach


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    A list of `weights` is assigned to the sources in name order, nulls last, and cycles if there are more sources
    than weights. A mapping assigns weights by source name, defaulting to 1. The mix targets `scale` times the
    corpus word count, with each source capped at `max_epochs` epochs.
    """

    weights: Sequence[float] | Mapping[str, float] = (5, 2, 1)
    scale: float = 1.5
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            [1, *self.weights.values()]
            if isinstance(self.weights, Mapping)
            else self.weights
        )
        if min(weights, default=0) <= 0 or self.scale < 0 or self.max_epochs < 0:
            raise ValueError(
                "Weights must be positive, and scale and max_epochs must not be negative."
            )

    def weight_of(self, source: Column, rank: Column) -> Column:
        """Return the weight of `source`, given its zero-based `rank` among all sources."""
        if isinstance(self.weights, Mapping):
            return coalesce(
                typed_literal(dict(self.weights), "map<string, double>")[source],
                lit(1.0),
            )
        return typed_literal(list(self.weights), "array<double>")[
            rank % len(self.weights)
        ]


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Add each document's word count `size`, its source's `source_size` and `target`, and `taken`, its words in the mix.

    A source's budget is its target rounded to whole words, and is allocated to full epochs first. For the final
    partial epoch, documents are range-partitioned by a seeded hash and included until their running total reaches
    the budget, which may happen mid-document. A source can span any number of partitions, and the result is
    deterministic regardless of input partitioning.

    Null `source` and `doc_id` values are treated like any other value. A null or empty text has size 0 and
    contributes nothing. Rows with the same id, source and text are all counted and get the same result, so a
    cutoff that falls on them misses the budget by less than one word per row. Empty input gives empty output.
    Output columns overwrite existing columns of the same name.
    """
    keys = {
        "source": col("source"),
        "draw": xxhash64(lit(recipe.seed), "doc_id", "text"),
        "doc_id": col("doc_id"),
    }
    doc_sizes = docs.select(
        *(key.alias(name) for name, key in keys.items()),
        count_words(text_or_empty()).alias("size"),
    )
    grouped = stored(
        doc_sizes.groupBy(*keys, "size").agg(
            count("*").alias("rows"), F.sum("size").alias("words")
        )
    )
    targets = compute_source_targets(
        stored(grouped.groupBy("source").agg(F.sum("words").alias("source_size"))),
        recipe,
    )

    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    cumulative = with_exclusive_prefix_sum(
        grouped.select("*", source_key),
        ["draw", "doc_id"],
        "words",
        "before",
        within=["origin"],
    )
    planned = (
        attach(
            cumulative, targets.select(source_key, "source_size", "target"), ["origin"]
        )
        .withColumns(
            {
                "budget": F.round("target").cast("long"),
                "epoch_size": greatest("source_size", lit(1)),
            }
        )
        .withColumn(
            "in_last_epoch",
            expr("least(greatest(budget % epoch_size - before, 0), words) DIV rows"),
        )
        .withColumn("taken", expr("budget DIV epoch_size * size + in_last_epoch"))
    )
    return left_join_lookup(
        docs,
        stored(planned.select(*keys, "size", "source_size", "target", "taken")),
        **keys,
    )


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the `target` word count to a materialized table of `source` and `source_size`.

    Words are allocated by weighted water-filling: the shortfall of a capped source is redistributed to the others,
    so all uncapped sources get the same number of words per unit of weight. That level is the maximum reached by
    capping the sources one at a time, in ascending order of supply per unit of weight.
    """
    weighted = (
        with_rank(sources, [asc_nulls_last("source")], "place")
        .withColumn("weight", recipe.weight_of(col("source"), col("place")))
        .withColumn("supply", col("source_size") * float(recipe.max_epochs))
    )
    weighted, (n_words, total_weight) = materialize_with_aggregate(
        weighted, "(zeroifnull(sum(source_size)), sum(weight))"
    )
    order_by = [col("supply") / col("weight"), col("place")]
    cumulative = with_exclusive_prefix_sum(
        with_exclusive_prefix_sum(weighted, order_by, "supply", "supplied"),
        order_by,
        "weight",
        "spent",
    )
    words_per_weight = F.max(
        (recipe.scale * n_words - col("supplied")) / (lit(total_weight) - col("spent"))
    )
    target = least(
        "supply", col("weight") * lit(cumulative.agg(words_per_weight).first()[0])
    )
    return weighted.select("source", "source_size", target.alias("target"))


def apply_mix(planned: DataFrame) -> DataFrame:
    """Expand the output of `plan_mix` to one row per document and zero-based `epoch` in which it is used.

    The document at each source's budget cutoff is truncated after its last included word. Other texts are unchanged.
    """
    epochs = explode(expr("sequence(0, (taken - 1) DIV size)"))
    remaining_words = col("taken") - col("epoch") * col("size")
    text = when(
        remaining_words < col("size"), _truncate_to_words(col("text"), remaining_words)
    ).otherwise(col("text"))
    return (
        planned.where("taken > 0").withColumn("epoch", epochs).withColumn("text", text)
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(
            regexp_extract_all(text, lit(rf"\G\s*+{WORD_PATTERN}"), 0),
            1,
            n_words.cast("int"),
        ),
        "",
    )
