"""Test mix plans against iteratively redistributed reference targets, and the mixed output against its plan."""

from itertools import cycle

import pytest

from strandloom.llm import queries
from strandloom.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.llm.corpus import (
    CLEAN_DOCS,
    ALL_DOCS,
    make_document,
    to_dataframe,
    split_words,
)
from tests.support import Row, assert_same_rows, group_rows, collect_rows


def compute_reference_targets(sizes, config):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(config.weights),
        )
    )
    targets, remaining_budget = {}, config.scale * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > config.max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = float(config.max_epochs * sizes[source])
            remaining_budget -= targets[source]
            del weights[source]


def assert_valid_plan(plan, docs, config):
    sizes = {
        source: sum(len(split_words(doc.text)) for doc in source_docs)
        for source, source_docs in group_rows(docs, "source").items()
    }
    targets = compute_reference_targets(sizes, config)
    expected = [
        Row(
            doc_id=doc.doc_id,
            size=len(split_words(doc.text)),
            source_size=sizes[doc.source],
            target=targets[doc.source],
        )
        for doc in docs
    ]
    assert_same_rows(expected, plan)
    for source, rows in group_rows(plan, "source").items():
        truncated = [row for row in rows if row.taken % max(row.size, 1)]
        assert len({row.doc_id for row in truncated}) <= 1
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], abs=max(len(truncated) - 0.5, 0.5)
        )
        epochs = targets[source] // max(sizes[source], 1)
        assert all(
            epochs * row.size
            <= row.taken
            <= min(epochs + 1, config.max_epochs) * row.size
            for row in rows
        )


def test_plan_meets_budgets_on_edge_cases_and_is_deterministic(
    spark, cramped_spark, corpus_dir
):
    plan = collect_rows(queries.source_mix(spark, corpus_dir))
    assert_valid_plan(plan, ALL_DOCS, MixConfig())
    assert_same_rows(
        plan, collect_rows(plan_mix(to_dataframe(cramped_spark, ALL_DOCS[::-1])))
    )


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig(),
        MixConfig((1, 9), 0.3),
        MixConfig((3, 1, 1), 2.5, 4),
        MixConfig(scale=5),
    ],
)
def test_handles_skewed_tiny_and_empty_sources(cramped_spark, recipe):
    docs = [
        make_document(n, "ka " * (n % 17), source=f"s{n % 40}" if n % 3 else None)
        for n in range(900)
    ]
    docs += [
        make_document(900, "", source="empty"),
        make_document(901, "ka", source="Tiny"),
    ]
    assert_valid_plan(
        collect_rows(plan_mix(to_dataframe(cramped_spark, docs), recipe)), docs, recipe
    )


def test_mixed_output_matches_planned_word_counts(spark):
    plan = plan_mix(to_dataframe(spark, CLEAN_DOCS))
    mixed = group_rows(collect_rows(apply_mix(plan).orderBy("epoch")), "doc_id")
    for doc in collect_rows(plan):
        assert sum(len(split_words(row.text)) for row in mixed[doc.doc_id]) == doc.taken
        assert all(
            row.epoch == n and doc.text.startswith(row.text)
            for n, row in enumerate(mixed[doc.doc_id])
        )


def test_accepts_weights_keyed_by_source_name(spark):
    plan = plan_mix(
        to_dataframe(spark, CLEAN_DOCS), MixConfig({"books": 3, "absent": 9}, scale=0.1)
    )
    targets = {row.source: row.target for row in collect_rows(plan)}
    assert (
        targets["books"]
        == pytest.approx(3 * targets["web"])
        == pytest.approx(3 * targets["news"])
    )


def test_different_seeds_sample_different_documents(spark):
    plans = (
        plan_mix(to_dataframe(spark, CLEAN_DOCS), MixConfig(scale=0.3, seed=seed))
        for seed in (0, 1)
    )
    first_sample, second_sample = (
        {row.doc_id for row in collect_rows(plan) if row.taken} for plan in plans
    )
    assert first_sample != second_sample
