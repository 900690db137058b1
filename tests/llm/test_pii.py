"""Test PII detection and redaction. All addresses, numbers, keys and passwords here are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from strandloom.llm import queries
from strandloom.llm.boosting import BoostedTrees
from strandloom.llm.pii import RULE_KINDS, detect_pii, fit_span_model, redact
from strandloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import ALL_DOCS, make_document, to_dataframe, texts_to_dataframe
from tests.support import Row, assert_same_rows, collect_rows


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"0 1 9 25 255 256 0007 . . . - + @ ( ) a b.c é \U0001f600 _ %".split(),
    *[
        " ",
        " ",
        "\n",
        "1.2.3.",
        "x@y.",
        "+49 30 ",
        "4111111111111111",
        "4111 1111 ",
        "1111-1111",
        "12345",
    ],
]


def by_plain_rules(doc):
    spans = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, doc.text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    serialized_spans = ",".join(span for matches in spans.values() for span in matches)
    counts = {f"n_{kind}": len(matches) for kind, matches in spans.items()}
    return Row(
        counts,
        doc_id=doc.doc_id,
        base_sha256=hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts):
    detected_df = detect_pii(texts_to_dataframe(spark, texts), model)
    return [
        row.text
        for row in sorted(collect_rows(redact(detected_df)), key=lambda row: row.doc_id)
    ]


def test_rules_match_reference_regexes_and_prose_is_not_flagged(spark, tmp_path):
    rng = random.Random(0)
    fuzzed_docs = [
        make_document(1000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=60)))
        for i in range(600)
    ]
    to_dataframe(spark, ALL_DOCS + fuzzed_docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_rows(queries.personal_data(spark, str(tmp_path)))
    expected = [*map(by_plain_rules, ALL_DOCS + fuzzed_docs)]
    assert all(sum(row[f"n_{kind}"] for row in expected) > 20 for kind in RULE_KINDS)
    assert_same_rows(expected, actual)
    for row in actual:
        rule_spans = ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in RULE_KINDS
        )
        assert row.spans.startswith(rule_spans)
        assert hashlib.sha256(rule_spans.encode()).hexdigest() == row.base_sha256
        assert not row.spans or 1000 <= row.doc_id < 1600


def test_context_disambiguates_pii_from_similar_strings(spark, model):
    cases = {
        "Please call 212-555-0147 today": "Please call [TELEPHONE] today",
        "Your order 212-555-0147 is here": "Your order 212-555-0147 is here",
        'Set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" now': 'Set token = "[SECRET]" now',
        "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567": "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
        "Write to ada [at] example [dot] org soon": "Write to [MAILBOX] soon",
        "Have a look at example.com on 2021-03-14 10:35:07": "Have a look at example.com on 2021-03-14 10:35:07",
        "Pay to DE89370400440532013000, SSN 078-05-1120": "Pay to [IBAN], SSN [SSN]",
        "\ufeff\U0001f600 a@example.org\ufeffé 10.0.0.1": "\ufeff\U0001f600 [EMAIL]\ufeffé [IP]",
        "root@10.0.0.1 has 4111 1111 1111 1111": "[EMAIL] has [CARD]",
        "": "",
        None: None,
    }
    assert redact_texts(spark, model, cases) == list(cases.values())


def test_detects_held_out_examples_with_calibrated_probabilities(spark, model):
    rows = collect_rows(
        detect_pii(generate_synthetic_examples(spark, 3000, seed=1), model)
    )
    spans = [
        (span.pop("probability"), span in row.labels)
        for row in rows
        for span in row.spans
    ]
    model_spans = [
        (probability, is_correct)
        for probability, is_correct in spans
        if probability < 1
    ]
    covered = [
        any(
            span["start"] <= label["start"] and label["end"] <= span["end"]
            for span in row.spans
        )
        for row in rows
        for label in row.labels
    ]
    mean_probability, precision = np.mean(model_spans, axis=0)
    assert min(np.mean(covered), precision) >= 0.97
    assert mean_probability == pytest.approx(precision, abs=0.02)


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    texts = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.c " * 20_000,
    ]
    *long_runs, long_domain, many_spans = redact_texts(
        spark, model, [f"{text} end 1.2.3.4" for text in texts]
    )
    assert all(text.endswith(" end [IP]") for text in long_runs)
    assert (long_domain, many_spans) == (
        "[EMAIL] end [IP]",
        "é [EMAIL] " * 20_000 + " end [IP]",
    )


def test_boosted_trees_learn_xor_and_column_expression_matches_numpy(spark):
    features = np.random.default_rng(0).integers(0, 80, (600, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 50)
    trees = BoostedTrees.fit(features[:400], labels[:400], 20, 3).calibrated(
        features[400:500], labels[400:500]
    )
    assert np.mean((trees.predict(features[500:]) > 0.5) == labels[500:]) > 0.95
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    assert [
        row[0]
        for row in features_df.select(trees.probability(features_df.features)).collect()
    ] == pytest.approx(trees.predict(features))


def test_fit_raises_on_too_few_labels(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
