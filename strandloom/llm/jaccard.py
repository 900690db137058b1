"""Exact Jaccard self-join of shingle sets, implemented as a grouped prefix join (Bouros, Ge and Mamoulis 2012).

Sets are grouped by size and by their prefix of rarest shingles. Pairs of groups that share a prefix shingle go
through size and positional filters, and only the remaining pairs are expanded and verified. Shingles unique to
one text can never match, so a prefix depends only on their count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    octet_length,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from strandloom.llm.columns import WORD_PATTERN, text_or_empty
from strandloom.llm.components import merge_components
from strandloom.llm.documents import unique_column_name, left_join_lookup
from strandloom.llm.shingle_sets import build_shingle_sets, text_digest
from strandloom.llm.storage import stored, materialize_with_aggregate

# Pivot rounds repeat while there are more than this many candidates per posting and the last round removed over 25%.
_SMALL_CANDIDATE_COUNT = 8
_SHRINK_RATIO_THRESHOLD = 0.75
_SIZE_CLASS_RATIO = 1.02


class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    Words are compared after ASCII lowercasing. A text with fewer words than the shingle size counts as one
    shingle. A text that is null or has no words has an empty set and matches nothing, not even its duplicates.
    Texts are never truncated, and the threshold is inclusive. Every row is treated as a document, even if its
    `doc_id` is null or duplicated. Empty input gives empty output. Output columns overwrite existing columns of
    the same name.

    The constructor eagerly reads the documents and materializes their shingle sets, which all methods reuse.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, percent: int = 80
    ) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and percent must lie between 1 and 100."
            )
        self._docs, self._percent = docs, percent
        texts = docs.select(
            "doc_id", text_digest().alias("digest"), octet_length("text").alias("bytes")
        )
        texts = texts.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
        texts, n_bytes = materialize_with_aggregate(texts, "sum(bytes)")
        sets = stored(build_shingle_sets(docs, n_bytes or 0, shingle_words, percent))
        self._texts = stored(
            texts.join(sets.select("digest", "set_id", "size"), "digest")
        )

        self._sets = sets.where("size(prefix) > 0").withColumn(
            "n_shared", F.size("shared")
        )
        # A hash collision between two prefixes merges their groups, which only adds candidates.
        grouped = self._sets.withColumn(
            "prefix_group", xxhash64("size", "n_shared", "prefix")
        )
        self._members = stored(
            grouped.selectExpr("set_id", "prefix_group", "set_id AS component")
        )
        self._postings = stored(
            grouped.select("prefix_group", "size", "n_shared", "prefix")
            .distinct()
            .selectExpr(
                "* EXCEPT (prefix)",
                "posexplode(arrays_zip(prefix, array_prepend(prefix, NULL))) AS (i, two)",
            )
            .selectExpr(
                "prefix_group",
                "size",
                "n_shared - i AS rest",
                "two.prefix AS shingle",
                "two.`1` AS previous",
            )
            .where("shingle IS NOT NULL")
        )

    def with_components(self) -> DataFrame:
        """Return the documents with `n_shingles` and `component_id`, the smallest `doc_id` in the connected component.

        `component_id` is null only if every `doc_id` in the component is null.
        """
        lookup = self._labelled_texts().selectExpr(
            "digest", "size AS n_shingles", "first.doc_id AS component_id"
        )
        labelled = left_join_lookup(self._docs, stored(lookup), digest=text_digest())
        return labelled.withColumn(
            "component_id", expr("if(n_shingles = 0, doc_id, component_id)")
        )

    def families(self) -> DataFrame:
        """Return each distinct text's `digest` and `family`, a component label that works even without a `doc_id`."""
        return stored(
            self._labelled_texts().selectExpr("digest", "first.digest AS family")
        )

    def without_near_duplicates(self) -> DataFrame:
        """Keep one row per component: the one with the smallest `doc_id`, nulls last, with ties broken by hash."""
        docs = self._docs
        key_col, rank_col, keep_col = (
            unique_column_name(docs, name) for name in ("_key", "_place", "_stays")
        )
        representatives = self._labelled_texts().where("digest = first.digest")
        representatives = representatives.select(
            struct("digest", "doc_id").alias(key_col), lit(True).alias(keep_col)
        )
        dedup_window = Window.partitionBy(key_col).orderBy(
            expr("xxhash64(string(struct(* EXCEPT (text))))")
        )
        return (
            docs.withColumn(key_col, struct(text_digest().alias("digest"), "doc_id"))
            .withColumn(rank_col, row_number().over(dedup_window))
            .where(col(rank_col) == 1)
            .join(representatives, key_col, "left")
            .where(col(keep_col) | ~text_or_empty().rlike(WORD_PATTERN))
            .drop(key_col, rank_col, keep_col)
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts as `doc_id_a`, `doc_id_b` (each text's smallest id) and `jaccard`.

        Unlike the components, this output grows quadratically with the size of a near-duplicate cluster.
        """
        texts = self._texts.select("set_id", "doc_id")
        return (
            self._all_links()
            .join(texts.toDF("set_a", "doc_id_a"), "set_a")
            .join(texts.toDF("set_b", "doc_id_b"), "set_b")
            .select("doc_id_a", "doc_id_b", "jaccard")
        )

    def with_link_counts(self) -> DataFrame:
        """Return the documents with `n_links`, the number of other rows each one matches. As expensive as `links`."""
        neighbour_counts = (
            self._all_links()
            .selectExpr("stack(2, set_a, set_b, set_b, set_a) AS (set_id, other)")
            .join(self._texts.selectExpr("set_id AS other", "copies"), "other")
            .groupBy("set_id")
            .agg(F.sum("copies").alias("others"))
        )
        texts_with_counts = self._texts.join(neighbour_counts, "set_id", "left")
        lookup = texts_with_counts.selectExpr(
            "digest", "if(size = 0, 0, copies - 1 + zeroifnull(others)) AS n_links"
        )
        return left_join_lookup(self._docs, stored(lookup), digest=text_digest())

    def _all_links(self) -> DataFrame:
        buckets = _Buckets(self._postings, self._members, attempt=0)
        return self._verified(buckets.remaining_pairs(self._percent))

    def _labelled_texts(self) -> DataFrame:
        """Return each distinct text with its component's representative in `first`."""
        labelled = self._texts.join(self._connected_members(), "set_id", "left")
        labelled = stored(
            labelled.withColumn("component", coalesce("component", "set_id"))
        )
        representative = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        ).alias("first")
        return labelled.join(
            stored(labelled.groupBy("component").agg(representative)), "component"
        )

    def _connected_members(self) -> DataFrame:
        """Return each set that has a non-empty prefix, with its `component`.

        Pairs that are already connected need no verification, so each set is first compared with a single pivot.
        This connects a near-duplicate cluster with one comparison per member. All candidate pairs that still span
        two components are then verified, so the result is exact regardless of how effective the pivots were.
        """
        members = self._members
        attempt = 0
        prev_open_pairs = math.inf
        buckets = _Buckets(self._postings, members, attempt)
        while (
            buckets.open_pairs
            and buckets.open_pairs < _SHRINK_RATIO_THRESHOLD * prev_open_pairs
        ):
            members = merge_components(
                members,
                self._verified(buckets.pivot_pairs(self._percent)).select("a", "b"),
            )
            attempt = attempt + 1
            prev_open_pairs = buckets.open_pairs
            buckets = _Buckets(self._postings, members, attempt)
            if buckets.open_pairs <= _SMALL_CANDIDATE_COUNT * buckets.open_postings:
                break
        if not buckets.open_pairs:
            return members
        return merge_components(
            members,
            self._verified(buckets.remaining_pairs(self._percent)).select("a", "b"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the (`set_a`, `set_b`) pairs that meet the similarity threshold and add their `jaccard`."""
        sets = self._sets.select("set_id", "size", "shared")
        return (
            pairs.join(sets.toDF("set_a", "size_a", "shared_a"), "set_a")
            .join(sets.toDF("set_b", "size_b", "shared_b"), "set_b")
            .withColumn(
                "common", F.size(array_intersect("shared_a", "shared_b")).cast("long")
            )
            .where(f"100 * common >= {self._percent} * (size_a + size_b - common)")
            .select(
                *pairs.columns, expr("common / (size_a + size_b - common) AS jaccard")
            )
        )


class _Buckets:
    """Inverted index from shingle to prefix groups, with each group split into one cell per component.

    Shingles whose sets all belong to one component are already resolved and are dropped. `open_postings` counts
    the sets listed under the remaining shingles, and `open_pairs` is an upper bound on their cross-component
    pairs. Both candidate generation methods return `set_a` and `set_b` with their components `a` and `b`.
    """

    def __init__(self, postings: DataFrame, members: DataFrame, attempt: int) -> None:
        self._members = members
        cells = members.groupBy("prefix_group", "component").agg(
            count("*").alias("n"), F.min("set_id").alias("lead")
        )
        cell_postings = postings.join(stored(cells), "prefix_group")
        # The first round picks the set with the fewest shingles rarer than this one, typically the cluster's original.
        pivot_rank = (
            xxhash64(lit(attempt), "shingle", "lead")
            if attempt
            else col("size") - col("rest")
        )
        pivot = struct(pivot_rank.alias("merit"), "lead", "component", "size")
        shingle_stats = (
            cell_postings.groupBy("shingle", "component")
            .agg(F.sum("n").alias("n"), F.min(pivot).alias("pivot"))
            .groupBy("shingle")
            .agg(
                expr("sum(n) AS crowd"),
                expr("max((n, component)) AS largest"),
                expr("min(pivot) AS pivot"),
            )
            .where("largest.n < crowd")
        )
        totals_expr = "array(zeroifnull(sum(crowd)), zeroifnull(sum(double(crowd) * (crowd - largest.n))))"
        shingle_stats, (self.open_postings, self.open_pairs) = (
            materialize_with_aggregate(shingle_stats, totals_expr)
        )
        self._cells = cell_postings.join(shingle_stats, "shingle")

    def pivot_pairs(self, percent: int) -> DataFrame:
        """Pair each set with the pivot of the most frequent shingle in its prefix, subject to the size filter."""
        pivots = (
            self._cells.where("component != pivot.component")
            .where(
                f"100 * least(size, pivot.size) >= {percent} * greatest(size, pivot.size)"
            )
            .groupBy("prefix_group", "component")
            .agg(expr("max_by(pivot, (crowd, shingle)) AS pivot"))
        )
        return self._members.join(
            stored(pivots), ["prefix_group", "component"]
        ).selectExpr(
            "set_id AS set_a",
            "pivot.lead AS set_b",
            "component AS a",
            "pivot.component AS b",
        )

    def remaining_pairs(self, percent: int) -> DataFrame:
        """Return all cross-component pairs of sets whose groups pass the size and positional filters.

        At the first shingle two sets share, their overlap is at most either set's remaining shingle count (`rest`),
        which bounds the size of a matching set. The join key includes the size class and whether a cell is in the
        shingle's largest component, so cells of that component are never joined to each other.
        """
        cells = self._cells.selectExpr(
            "shingle",
            "previous",
            "size",
            "prefix_group",
            "component",
            "component = largest.component AS in_largest",
            f"rest * {100 + percent} DIV {percent} - size AS largest_partner",
        ).transform(stored)
        smaller = cells.where("largest_partner >= size").select(
            "shingle",
            "in_largest",
            _size_class(col("size")).alias("size_class"),
            struct("*").alias("x"),
        )
        min_size = expr(f"(size * {percent} + 99) DIV 100")
        larger = cells.select(
            "shingle",
            explode(expr("if(in_largest, array(false), array(false, true))")).alias(
                "in_largest"
            ),
            sequence(
                _size_class(min_size), _size_class(least("size", "largest_partner"))
            ).alias("size_class"),
            struct("*").alias("y"),
        ).withColumn("size_class", explode("size_class"))
        group_pairs = stored(
            smaller.join(larger, ["shingle", "in_largest", "size_class"])
            .where(
                "x.component != y.component AND (x.size, x.component) < (y.size, y.component)"
            )
            .where("x.size <= y.largest_partner AND y.size <= x.largest_partner")
            .where("(x.previous = y.previous) IS NOT TRUE")
            .select("x.prefix_group", "x.component", "y.prefix_group", "y.component")
            .toDF("group_a", "a", "group_b", "b")
            .distinct()
        )
        members = self._members.select("set_id", "prefix_group", "component")
        return (
            group_pairs.join(members.toDF("set_a", "group_a", "a"), ["group_a", "a"])
            .join(members.toDF("set_b", "group_b", "b"), ["group_b", "b"])
            .select("set_a", "set_b", "a", "b")
        )


def _size_class(size: Column) -> Column:
    return floor(log(_SIZE_CLASS_RATIO, size))
