"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from strandloom.operators import curation, long_qc, short_qc, sketches
from strandloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, cohort, capsys):
    """Yield a function that runs an operator on a cohort table and returns the executed physical plan."""

    def get_executed_plan(operator, table_name):
        result_df = operator(read_table(spark, cohort.folder, table_name))
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield get_executed_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_curation_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(curation.build_sample_sheets, "runinfo")
    assert "EqualTo(library_strategy,WGS), EqualTo(library_source,GENOMIC)" in plan
    assert "platform" not in plan
    assert "Python" not in plan


def test_short_read_qc_uses_one_shuffle_and_one_arrow_udf_pass(plan_of):
    plan = plan_of(
        lambda reads_df: short_qc.select_clean_reads(short_qc.run_pair_qc(reads_df)),
        "short_reads",
    )
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("BatchEvalPython"),
    ) == (1, 1, 0)


def test_length_quantiles_skip_read_scoring_udf(plan_of):
    assert "Python" not in plan_of(long_qc.approx_read_length_quantiles, "long_reads")


def test_reads_are_sketched_before_any_shuffle(plan_of):
    plan = plan_of(sketches.approx_distinct_kmers, "short_reads")
    assert "Exchange" not in re.search("MapInArrow.*?FileScan", plan, re.DOTALL)[0]
