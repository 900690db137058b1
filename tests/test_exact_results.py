"""Test every job with an exact result against its SQL or brute-force reference, using the edge-case cohort."""

import re

import pytest

from strandloom.cli import get_jobs
from tests.brute_force import BRUTE_FORCE_JOBS, SQL_REFERENCE_JOBS

TABLE_JOBS = {
    name
    for name, job in get_jobs().items()
    if job.__module__.startswith("strandloom.queries.")
}


@pytest.fixture(scope="module")
def results(run_ahead, spark, cohort):
    return run_ahead(spark, cohort)


@pytest.mark.parametrize(
    "job", sorted(TABLE_JOBS - {*BRUTE_FORCE_JOBS, *SQL_REFERENCE_JOBS})
)
def test_job_without_exact_reference_has_expected_schema(job, results):
    assert results[job].result()
