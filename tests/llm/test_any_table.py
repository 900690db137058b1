"""Contract tests for all operators and stages: empty input, all-null rows, column name collisions and query plans."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from strandloom import llm
from strandloom.llm import (
    fingerprints,
    language,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    sharding,
    tokens,
)
from strandloom.llm.documents import COLUMNS, read_documents
from strandloom.llm.jaccard import JaccardJoin
from strandloom.llm.pii_examples import generate_synthetic_examples
from strandloom.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import CLEAN_DOCS, make_document, to_dataframe
from tests.support import assert_same_rows, collect_rows

OPERATORS = {
    "quality": lambda docs: quality.evaluate_quality(
        docs, quality.fit_references(docs)
    ),
    "language": lambda docs: language.identify_language(
        docs, language.fit_dictionaries(docs)
    ),
    "sharding": lambda docs: sharding.assign_shards(
        docs, sharding.build_slot_table("ab", 7)
    ),
    "pii": lambda docs: pii.redact(
        pii.detect_pii(
            docs,
            pii.fit_span_model(generate_synthetic_examples(docs.sparkSession, 300)),
        )
    ),
    "mixing": mixing.plan_mix,
    "jaccard": lambda docs: JaccardJoin(docs).with_components(),
    "bins": packing.pack_documents,
    "lines": line_dedup.delete_repeated_runs,
    "fingerprints": fingerprints.with_fingerprint,
    "tokens": lambda docs: tokens.count_tokens(
        docs, tokens.load_verified_vocabulary(TOKENIZER_FILE)
    ),
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "unused")
    for name, stage in corpus_pipeline.STAGES
}
STEPS = OPERATORS | STAGES
# The email address is synthetic test data.
SMALL_CORPUS = [
    *CLEAN_DOCS[:6],
    make_document(6, CLEAN_DOCS[5].text),
    make_document(7, CLEAN_DOCS[4].text + " ka@example.org"),
]
NULL_DOCS = [make_document(None, None, None, None)] * 2


def find_column_names_in_source():
    """Return the quoted names and SQL aliases in the package source, covering both output and temporary columns."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    return sorted(
        set(re.findall(r'(?:"| AS )([a-z_]+)\b', source)) - COLUMNS.keys()
        | {"dotted.name", "__key"}
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    """Yield a future of each step's rows for each input. Steps run concurrently because jobs this small mostly wait."""
    small_df = to_dataframe(spark, SMALL_CORPUS)
    input_dfs = {
        "plain": small_df,
        "clashing": small_df.select(
            "*", *(lit("extra").alias(name) for name in find_column_names_in_source())
        ),
        "empty": to_dataframe(spark, []),
        "nulls": to_dataframe(spark, NULL_DOCS),
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (step, scenario): pool.submit(
            lambda transform, docs: collect_rows(transform(docs)), STEPS[step], docs
        )
        for scenario, docs in input_dfs.items()
        for step in STEPS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("step", STEPS)
def test_extra_columns_do_not_affect_results(step, outcomes):
    baseline_rows, collision_rows = (
        outcomes[step, scenario].result() for scenario in ("plain", "clashing")
    )
    columns = list(baseline_rows[0])
    assert_same_rows(
        *(
            [{name: repr(row[name]) for name in columns} for row in rows]
            for rows in (baseline_rows, collision_rows)
        )
    )
    passthrough_columns = (
        set(find_column_names_in_source()) - set(columns)
        if step in OPERATORS and step != "bins"
        else set()
    )
    assert all(row.keys() == {*columns, *passthrough_columns} for row in collision_rows)
    assert all(
        row[name] == "extra" for row in collision_rows for name in passthrough_columns
    )


@pytest.mark.parametrize("step", STEPS)
def test_empty_input_returns_empty_output(step, outcomes):
    assert outcomes[step, "empty"].result() == []


@pytest.mark.parametrize("step", STEPS)
def test_handles_all_null_rows(step, outcomes):
    expected_count = {"language_id": 0, "source_mix": 0, "near_duplicates": 1}.get(
        step, len(NULL_DOCS)
    )
    assert len(outcomes[step, "nulls"].result()) == expected_count


@pytest.mark.parametrize(
    ("operator", "python_passes"),
    [
        ("quality", 0),
        ("pii", 0),
        ("fingerprints", 0),
        ("sharding", 0),
        ("language", 1),
        ("tokens", 1),
    ],
)
def test_row_wise_operators_do_not_shuffle(
    spark, corpus_dir, capsys, operator, python_passes
):
    OPERATORS[operator](read_documents(spark, corpus_dir)).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"\bExchange|BatchEvalPython|from_json", plan)
    assert plan.count("ArrowEvalPython") == python_passes
