"""Shared fixtures for Spark sessions and test tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from strandloom.cli import get_jobs
from strandloom.scaling import limits
from strandloom.session import build_session
from tests.cohort import write_cohort
from tests.support import Tables, collect_rows, get_expected_columns


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Fail any test that runs an accidental cross join caused by missing join keys.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with limits so low that even the test tables exceed one task, one file or a broadcast."""
    session = spark.newSession()
    limit_overrides = {
        limits.BROADCAST_BYTES: 0,
        limits.SORTED_ROWS: 20,
        limits.SHARD_BASES: 6000,
        limits.SHARD_ROWS: 25,
        limits.COPY_BYTES: 10,
        limits.RANGE_BYTES: 37,
        limits.FAN_OUT: 4,
    }
    for limit, value in limit_overrides.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def cohort(spark, tmp_path_factory):
    """Write the synthetic cohort from `tests.cohort` and return its tables."""
    folder = tmp_path_factory.mktemp("cohort")
    write_cohort(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and of the test's checkpoints so far."""
    df_class = type(spark.range(0))
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, original=df_class.checkpoint: df.explain() or original(df),
    )
    return lambda df: df.explain() or capsys.readouterr().out


@pytest.fixture(scope="module")
def run_ahead(request):
    """Return a function that submits each `job` parameter of the module's selected tests to a thread pool.

    A job fails unless its output schema exactly matches the expected columns and types.
    On tables this small, query planning dominates the runtime, so running jobs concurrently improves CPU utilization.
    """
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    job_names = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )
    pool = ThreadPoolExecutor(4)

    def run_job(name, session, tables):
        result_df = get_jobs()[name](session, tables.folder)
        assert [
            " ".join(column) for column in result_df.dtypes
        ] == get_expected_columns(name)
        return collect_rows(result_df)

    def submit_jobs(session, tables):
        return {name: pool.submit(run_job, name, session, tables) for name in job_names}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)
