"""Test that materialized tables scale their file count with size and preserve rows and running totals."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, xxhash64

from strandloom.llm.storage import stored, materialize_with_aggregate, with_rank


@pytest.fixture(scope="module")
def hashes(spark):
    """Return a factory for incompressible DataFrames in a session with a 64 kB advisory partition size."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return lambda n_rows: session.range(n_rows, numPartitions=32).select(
        xxhash64("id").alias("hash")
    )


def test_file_count_scales_with_table_size(hashes):
    assert len(stored(hashes(100)).inputFiles()) <= 2
    large_df, n_rows = materialize_with_aggregate(hashes(200_000))
    assert n_rows == large_df.distinct().count() == 200_000
    assert (
        large_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 20_000
    )


def test_ranks_are_correct_when_range_partitions_span_files(hashes):
    ranked = (
        with_rank(stored(hashes(50_000)), ["hash"], "rank").toArrow().sort_by("hash")
    )
    assert ranked["rank"].to_pylist() == list(range(50_000))


def test_materializes_empty_table_with_zero_row_count(hashes):
    empty_df, n_rows = materialize_with_aggregate(hashes(100).where("hash = 0"))
    assert (empty_df.collect(), n_rows) == ([], 0)
