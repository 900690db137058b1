"""Text and array column expressions shared by several operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    zeroifnull,
)

# In Java regexes, whitespace means the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Tokenize on ASCII whitespace. Splitting on a literal space is twice as fast as regex-matching each word."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def count_words(text: Column) -> Column:
    """Count the tokens returned by `words`."""
    return size(words(text)).cast("long")


def normalize_letters(text: Column) -> Column:
    """Lowercase the text, collapse each run of non-letter characters to one space, and trim."""
    return trim(regexp_replace(lower(text), _NON_LETTER_PATTERN, " "))


def normalized_words(text: Column) -> Column:
    """Tokenize the text with the same normalization as `normalize_letters`."""
    return array_remove(split(lower(text), _NON_LETTER_PATTERN), "")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: Any, ddl: str) -> Column:
    """Convert nested lists and dicts to a single literal with the schema `ddl`."""
    return from_json(lit(json.dumps(value)), ddl)


def total(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n passes. `combine` must be associative with 0 as its identity."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - offset)))
        )

    def step_indices(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return bind_once(
        values, lambda array: aggregate(step_indices(array), array, scan_step)
    )
