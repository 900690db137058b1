"""Quality filters that compare a text's character and common-word distributions with per-language references.

Fitting runs two aggregations over the corpus. Evaluation is a projection of built-in functions and needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    median,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from strandloom.llm.columns import bind_once, typed_literal, text_or_empty, total, words
from strandloom.llm.documents import with_struct_fields

# Character histogram bins: lowercase or caseless letters, whitespace, each of `_MARKED_CLASSES`, and everything else.
_PLAIN_CHARS_PATTERN = r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+"
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\"()\-’“”«»。、，", r"!?¡¿！？")
_N_CLASSES = len(_MARKED_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REFERENCES_SCHEMA = "array<struct<lang:string, char_shares:array<double>, words:array<string>, word_shares:array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. The last entry of `word_shares` covers all words not in `words`."""

    lang: str | None
    char_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept. Distances range from 0 (identical histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.16
    max_word_distance: float = 0.25
    # Below these sample sizes, a histogram is too noisy to justify rejecting a text.
    min_histogram_chars: int = 200
    min_histogram_words: int = 30


def fit_references(
    docs: DataFrame,
    n_common_words: int = 24,
    min_docs: int = 10,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` with at least `min_docs` texts that contain a letter, using all such texts.

    Character shares are medians across documents, so low-quality outliers do not skew the reference. If no language
    has enough texts, the most frequent value is used, even if it is null. Empty input returns no references. More
    than `max_languages` distinct values raise a ValueError, because references are embedded in the query plan.
    """
    texts = docs.select("lang", "text").where(col("text").rlike(r"\p{L}"))
    # Round to whole thousandths to bound the aggregation state of the exact median.
    medians = (
        median(F.round(1e3 * col("classes")[i] / col("n_chars")))
        for i in range(_N_CLASSES)
    )
    language_stats = (
        with_struct_fields(texts, bind_once(_parse_text(col("text")), _sizes))
        .groupBy("lang")
        .agg(
            array(*medians).alias("thousandths"),
            F.sum("n_words").alias("n_words"),
            F.count("*").alias("n_docs"),
        )
    )
    stats_by_lang = {
        row.lang: row
        for row in language_stats.orderBy(desc("n_docs"), "lang")
        .limit(max_languages + 1)
        .collect()
    }
    if len(stats_by_lang) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} values of lang."
        )
    eligible_langs = [
        lang
        for lang, row in stats_by_lang.items()
        if lang is not None and row.n_docs >= min_docs
    ] or list(stats_by_lang)[:1]

    top_words_by_lang = (
        texts.select("lang", explode(words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word")),
        )
        .where(col("place") <= n_common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "n"))))
    )
    references = []
    for lang, top_words in top_words_by_lang.collect():
        if lang in eligible_langs:
            counts = [entry.n for entry in top_words]
            char_shares = _normalize(
                [share + 0.5 for share in stats_by_lang[lang].thousandths]
            )
            word_shares = _normalize(
                [*counts, stats_by_lang[lang].n_words - sum(counts)]
            )
            references.append(
                LanguageReference(
                    lang, char_shares, [entry.word for entry in top_words], word_shares
                )
            )
    return sorted(references, key=lambda reference: reference.lang)


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, computed over the full text, and a `kept` flag to each row.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters, and the characters `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts words covered by a word trigram that occurs more than once.
    - `base_failed` flags texts that are too short or too repetitive. These are never kept.
    - `char_distance` and `word_distance` are Jensen-Shannon distances to `nearest_lang`, the reference that
      minimizes their sum. The row's own `lang` is ignored, so a wrong or null label has no effect. Both thresholds
      are relaxed to allow for the sampling noise expected at the text's length.

    A null text is treated as empty and fails the base rules. A distance is null, and never rejects a text, if the
    text is below that histogram's minimum sample size or there are no references. Ties go to the first reference.
    Rows are evaluated independently, so duplicate rows get the same result and empty input returns an empty
    DataFrame. A text of n words takes O(n log n) time. Existing columns with the same names are overwritten.
    """

    def apply_thresholds(metrics: Column, nearest: Column) -> Column:
        n_chars = metrics["n_chars"]
        n_words = metrics["n_words"].cast("long")
        base_failed = (n_words < thresholds.min_words) | (
            metrics["n_repeat_words"] > n_words * thresholds.max_repeated_percent / 100
        )
        char_distance = when(
            n_chars >= thresholds.min_histogram_chars, nearest["char_distance"]
        )
        word_distance = when(
            n_words >= thresholds.min_histogram_words, nearest["word_distance"]
        )
        is_char_outlier = char_distance > _adjust_for_sample_size(
            thresholds.max_char_distance, lit(_N_CLASSES), n_chars
        )
        is_word_outlier = word_distance > _adjust_for_sample_size(
            thresholds.max_word_distance, nearest["n_bins"], n_words
        )
        return struct(
            *(metrics[name].cast("long").alias(name) for name in _COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (
                ~coalesce(base_failed | is_char_outlier | is_word_outlier, lit(False))
            ).alias("kept"),
            when(
                coalesce(char_distance, word_distance).isNotNull(), nearest["lang"]
            ).alias("nearest_lang"),
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    def evaluate_metrics(metrics: Column) -> Column:
        return bind_once(
            _nearest_reference(metrics, references),
            lambda nearest: apply_thresholds(metrics, nearest),
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    text_metrics = bind_once(
        _parse_text(text_or_empty()), lambda parts: _compute_metrics(parts, vocabulary)
    )
    return with_struct_fields(docs, bind_once(text_metrics, evaluate_metrics))


def jensen_shannon_distance(counts: Column, n: Column, shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between `counts`, which sum to `n`, and the distribution `shares`."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = transform(counts, lambda count: count / greatest(n, lit(1)))
    divergence = (
        total(zip_with(observed, shares, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _adjust_for_sample_size(distance: float, n_bins: Column, n: Column) -> Column:
    # A sample of size n from the reference itself has an expected divergence of about n_bins / (4n). Allow twice that.
    return sqrt(distance**2 + try_divide(n_bins, 2.0 * n))


def _normalize(values: list[float]) -> list[float]:
    return [value / sum(values) for value in values]


def _count_chars(characters: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{characters}]+", ""))


def _parse_text(text: Column) -> Column:
    """Return a struct of the `text`, its `words` and its `marked` (non-plain) characters.

    Most character counts run on `marked`, which is usually much shorter than the text.
    """
    return struct(
        text.alias("text"),
        words(text).alias("words"),
        regexp_replace(text, _PLAIN_CHARS_PATTERN, "").alias("marked"),
    )


def _sizes(parts: Column) -> Column:
    def build_size_metrics(word_chars: Column) -> Column:
        n_chars = length(parts["text"])
        marked_chars = parts["marked"]
        class_counts = array(
            word_chars - length(marked_chars),
            n_chars - word_chars,
            *(_count_chars(characters, marked_chars) for characters in _MARKED_CLASSES),
            length(marked_chars) - _count_chars("".join(_MARKED_CLASSES), marked_chars),
        )
        sizes = {
            "n_chars": n_chars,
            "n_words": F.size(parts["words"]),
            "word_chars": word_chars,
            "classes": class_counts,
        }
        return struct(*(size.alias(name) for name, size in sizes.items()))

    return bind_once(length(array_join(parts["words"], "")), build_size_metrics)


def _compute_metrics(parts: Column, vocabulary: list[str]) -> Column:
    non_blank_lines = F.filter(
        split(parts["text"], "\n"), lambda line: line.rlike(r"\S")
    )
    extra_metrics = {
        "n_symbols": _count_chars(_SYMBOLS, parts["marked"]),
        "n_dup_lines": bind_once(
            non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(parts["words"]),
        "common": _value_counts(
            F.filter(parts["words"], lambda word: word.isin(vocabulary))
        ),
    }
    return bind_once(
        _sizes(parts),
        lambda sizes: reduce(
            lambda acc, field: acc.withField(*field), extra_metrics.items(), sizes
        ),
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted as longs, with a hash in the high 32 bits and the position in the low 32. Only those
    with matching hashes are compared as strings.
    """

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_values: Column) -> Column:
            return F.filter(
                sorted_values,
                lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
                | (key(x) == key(get(sorted_values, i + 1))),
            )

        return bind_once(sort_array(values), keep_adjacent_duplicates)

    def decode_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *(word_array[start + i] for i in range(3))).alias("window"),
            start.alias("start"),
        )

    packed_keys = transform(
        F.slice(word_array, 3, F.size(word_array)),
        lambda last_word, i: shiftleft(
            xxhash64(word_array[i], word_array[i + 1], last_word), 32
        )
        + i,
    )
    candidates = transform(
        find_duplicates(packed_keys, lambda packed_key: shiftright(packed_key, 32)),
        decode_trigram,
    )
    starts = find_duplicates(candidates, lambda candidate: candidate["window"])["start"]
    return F.size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct element to its count."""

    def count_runs(sorted_values: Column) -> Column:
        run_ends = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i + 1),
        )
        run_lengths = bind_once(
            F.filter(run_ends, lambda end: end.isNotNull()),
            lambda ends: transform(
                ends, lambda end, i: end - zeroifnull(get(ends, i - 1))
            ),
        )
        return map_from_arrays(array_distinct(sorted_values), run_lengths)

    return bind_once(sort_array(values), count_runs)


def _nearest_reference(metrics: Column, references: list[LanguageReference]) -> Column:
    def compute_distances(reference: Column) -> Column:
        common_word_counts = transform(
            reference["words"],
            lambda word: zeroifnull(metrics["common"][word]).cast("double"),
        )
        word_counts = bind_once(
            common_word_counts,
            lambda counts: concat(counts, array(metrics["n_words"] - total(counts))),
        )
        distances = array(
            jensen_shannon_distance(
                metrics["classes"], metrics["n_chars"], reference["char_shares"]
            ),
            jensen_shannon_distance(
                word_counts, metrics["n_words"], reference["word_shares"]
            ),
        )
        return bind_once(
            distances,
            lambda distance_pair: struct(
                total(distance_pair).alias("sum"),
                reference["lang"].alias("lang"),
                distance_pair[0].alias("char_distance"),
                distance_pair[1].alias("word_distance"),
                metrics["n_words"].alias("n_words"),
                F.size(reference["word_shares"]).alias("n_bins"),
            ),
        )

    return array_min(
        transform(
            typed_literal(
                [asdict(reference) for reference in references], _REFERENCES_SCHEMA
            ),
            compute_distances,
        )
    )
