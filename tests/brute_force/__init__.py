"""Brute-force reference implementations, independent of the library, for jobs that cannot be expressed in SQL."""

from strandloom.cli import get_jobs
from strandloom.queries import has_reference_sql
from tests.brute_force import consensus, files, graphs, polishing, project, reads

BRUTE_FORCE_JOBS = {
    name: getattr(module, name)
    for module in (consensus, files, graphs, polishing, project, reads)
    for name in get_jobs()
    if hasattr(module, name)
}
SQL_REFERENCE_JOBS = list(filter(has_reference_sql, get_jobs()))


def expected_rows(job_name, tables):
    return (
        list(BRUTE_FORCE_JOBS[job_name](tables))
        if job_name in BRUTE_FORCE_JOBS
        else getattr(tables, job_name)
    )
