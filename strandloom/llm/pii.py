"""PII detection and redaction: regexes generate overlapping candidate spans, and boosted trees classify them.

Detection and redaction are projections of built-in functions and need no shuffle. The patterns use possessive
quantifiers and lookbehinds so that they run in linear time and without recursion.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from strandloom.llm.boosting import BoostedTrees
from strandloom.llm.columns import (
    bind_once,
    typed_literal,
    prefix_scan,
    text_or_empty,
    total,
)

# Matches of these kinds are PII whenever they pass validation, regardless of the model.
RULE_KINDS = ("email", "ip", "card", "phone")
# These kinds are matched for high recall and classified by the model: other card and account numbers, national phone
# numbers, SSNs, IBANs, IPv6 and MAC addresses, obfuscated email addresses, and keys and passwords.
MODEL_KINDS = ("account", "telephone", "ssn", "iban", "host", "mailbox", "secret")
KINDS = RULE_KINDS + MODEL_KINDS

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 32

_VALUE_COUNT_PATTERNS = (
    r"[0-9]",
    r"[A-Z]",
    r"[a-z]",
    r"[0-9]+",
    r" ",
    r"-",
    r"\.",
    r":",
    r"[()\[\]]",
    r"[/_]",
)
_FORMAT_PATTERNS = (
    r"^[+(]",
    r"^0",
    r"^[0-9A-Fa-f:]++$",
    r"^(?:19|20)[0-9]{2}[.-][01][0-9][.-]|^[0-3][0-9][.-][01][0-9][.-](?:19|20)|^(?:19|20)[0-9]{2}[ -](?:19|20)",
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[pos]_|sk[-_]|xox[bp]-)",
    r"\bdot\b",
)
_CUES_BEFORE = (
    r"\b(?:card|account|acct|visa|mastercard|amex|iban|konto|karte|compte|carte|cuenta|tarjeta)\b",
    r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    r"\b(?:ssn|social security|taxpayer)\b",
    r"(?:password|passwd|pwd|secret|token|key|bearer|passwort|contraseña)[\s\"'=:]*$",
    r"\b(?:order|invoice|isbn|sku|part|version|commit|sha1|md5|checksum|tracking|ref|total|timestamp)[\s#=:.no]*$",
    r"[=:] ?[\"']?$",
    r"[\w./-]$",
)
_CUES_AFTER = (
    r"^ ?(?:%(?!%)|€|eur\b|usd\b|km\b|kg\b|bytes\b|units\b)",
    r"^(?:[\w/@-]|\.\w)",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(_extract_digits(value)), ""), luhn_term))
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
    )


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    A generator with a `test` validator is rule-based and bypasses the model.
    """

    kind: str
    pattern: str
    test: Callable[[Column], Column] | None = None


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET_PATTERN}(?:\.|$)){{4}}"),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_valid_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator("account", r"[0-9](?:[ -]?[0-9]){7,}+"),
    CandidateGenerator("account", r"[0-9]{8,}+"),
    CandidateGenerator("telephone", r"[+(0-9](?:[ ().-]{0,2}[0-9]){6,}+"),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "host", r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?::[0-9A-Fa-f]{0,4}+){2,7}+"
    ),
    CandidateGenerator(
        "mailbox",
        r"(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z][\w-]++)++",
    ),
    CandidateGenerator("secret", r"(?<=[=:] ?[\"']?)[^\s\"'=:]{6,}+"),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]{20,}+"
    ),
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that predict a candidate's calibrated PII probability, with a decision threshold per kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    labelled_docs: DataFrame, max_candidates: int = 20_000, miss_cost: float = 2.0
) -> SpanModel:
    """Train the span classifier on rows of `text` and `labels`, an array of every PII span's `kind`, `start` and `end`.

    At most `max_candidates` candidates are sampled by hash. Candidates from a quarter of the texts are held out to
    calibrate the trees and to choose the lowest-cost threshold for each kind, where a false negative costs
    `miss_cost` times as much as a false positive.
    """

    def build_example(span: Column) -> Column:
        def matches_span(label: Column) -> Column:
            return (
                (label["kind"] == span["kind"])
                & (label["start"] == span["start"])
                & (label["end"] == span["end"])
            )

        is_positive = coalesce(exists("labels", matches_span), lit(False))
        return struct(
            _extract_features(span).alias("features"),
            is_positive.alias("label"),
            span["kind"].alias("kind"),
        )

    candidates = generate_candidates(
        text_or_empty(),
        [generator for generator in CANDIDATE_GENERATORS if not generator.test],
    )
    examples = labelled_docs.select(
        xxhash64("text").alias("draw"), inline(transform(candidates, build_example))
    )
    rows = examples.orderBy(*examples.columns).limit(max_candidates).collect()
    if len({(row.draw % 4 == 0, row.label) for row in rows}) < 4:
        raise ValueError(
            "There are too few true and false candidates to fit and calibrate a model."
        )
    text_hashes, features, labels, kinds = map(np.array, zip(*rows))
    held_out = text_hashes % 4 == 0
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.predict(features)

    def compute_cost(kind: str, threshold: float) -> float:
        misclassified = (
            held_out & (kinds == kind) & ((probabilities >= threshold) != labels)
        )
        return np.where(labels[misclassified], miss_cost, 1.0).sum()

    threshold_grid = sorted(
        (step / 20 for step in range(3, 18)), key=lambda threshold: abs(threshold - 0.5)
    )
    return SpanModel(
        trees,
        {
            kind: min(threshold_grid, key=lambda t: compute_cost(kind, t))
            for kind in MODEL_KINDS
        },
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `probability` of each PII span, sorted by start.

    Offsets are 0-based code points, with the end exclusive. Valid matches of `RULE_KINDS` are always kept, with
    probability 1. Any other span is kept if it meets its kind's threshold and is not contained in a kept span. Among
    spans with identical offsets, the highest probability wins, with ties broken by kind name. Spans may partially
    overlap.

    A null or empty text has no spans, and texts are never truncated. Rows are processed independently, so duplicate
    rows get the same spans and empty input returns an empty DataFrame. An existing `spans` column is overwritten.
    """
    thresholds = typed_literal(
        model.thresholds | dict.fromkeys(RULE_KINDS, 1.0), "map<string, double>"
    )

    def score_span(span: Column) -> Column:
        rules = (rule for rule in CANDIDATE_GENERATORS if rule.test)
        rule_scores = (
            when(span["kind"] == rule.kind, rule.test(span["value"]).cast("double"))
            for rule in rules
        )
        probability = coalesce(
            *rule_scores, bind_once(_extract_features(span), model.trees.probability)
        )
        # Field order is the sort key: a span must sort before any span it contains.
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["kind"].isin(*MODEL_KINDS).alias("optional"),
            (-probability).alias("minus_probability"),
            span["kind"].alias("kind"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return ~span["optional"] | (-span["minus_end"] > zeroifnull(prev_max_end))

        running_max_ends = prefix_scan(
            transform(spans, lambda span: -span["minus_end"]), greatest
        )
        return bind_once(
            running_max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    def to_output_span(span: Column) -> Column:
        values = (
            span["kind"],
            span["start"],
            -span["minus_end"],
            -span["minus_probability"],
        )
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("kind", "start", "end", "probability"))
            )
        )

    scored_spans = transform(
        generate_candidates(text_or_empty(), CANDIDATE_GENERATORS), score_span
    )
    selected_spans = F.filter(
        scored_spans,
        lambda span: -span["minus_probability"] >= thresholds[span["kind"]],
    )
    return docs.withColumn(
        "spans",
        transform(
            bind_once(sort_array(selected_spans), drop_nested_spans), to_output_span
        ),
    )


def redact(docs_with_spans: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with its kind in brackets, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    spans = col("spans")

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. The decoder strips the prepended byte order mark.
            segment = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_max_end = zeroifnull(get(max_ends, i - 1))
            replacement = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_max_end,
                concat(slice_text(prev_max_end, span["start"]), replacement),
            )

        return concat_ws(
            "",
            transform(spans, redact_segment),
            slice_text(array_max(max_ends), length("text")),
        )

    running_max_ends = prefix_scan(spans["end"], greatest)
    redacted = bind_once(
        encode("text", "UTF-32"),
        lambda utf32_bytes: bind_once(
            running_max_ends, lambda max_ends: replace_spans(utf32_bytes, max_ends)
        ),
    )
    return docs_with_spans.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    )


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all candidate spans from `generators`: `kind`, `start`, `end`, `value`, and context `before` and `after`."""

    def locate_matches(result: Column, gaps: Column) -> Column:
        values = result["values"]
        context_width = lit(_CONTEXT_CHARS)

        def build_span(end: Column, i: Column) -> Column:
            return struct(
                result["kind"].alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                lower(right(gaps[i], context_width)).alias("before"),
                lower(left(gaps[i + 1], context_width)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    def find_matches(kind: str, pattern: Column) -> Column:
        values = regexp_extract_all(text, pattern, 0)
        return struct(
            lit(kind).alias("kind"), pattern.alias("pattern"), values.alias("values")
        )

    results = array(
        *(
            find_matches(generator.kind, lit(generator.pattern))
            for generator in generators
        )
    )
    non_empty_results = F.filter(results, lambda result: size(result["values"]) > 0)
    return flatten(
        transform(
            non_empty_results,
            lambda result: bind_once(
                split(text, result["pattern"]),
                lambda gaps: locate_matches(result, gaps),
            ),
        )
    )


def _extract_features(span: Column) -> Column:
    """Build an integer feature vector from the span's kind, character counts, format and context cues."""
    value = span["value"]
    digit_run_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda run: length(run)
    )
    features = [
        *(span["kind"] == kind for kind in MODEL_KINDS),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _VALUE_COUNT_PATTERNS),
        array_min(digit_run_lengths),
        array_max(digit_run_lengths),
        _is_valid_card_number(value),
        when(span["kind"] == "iban", iban_remainder(value) == 1),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        *(span["before"].rlike(pattern) for pattern in _CUES_BEFORE),
        *(span["after"].rlike(pattern) for pattern in _CUES_AFTER),
    ]
    return array(*(zeroifnull(feature.cast("int")) for feature in features))
