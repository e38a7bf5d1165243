"""Tests that every job with a reference SQL query returns the same rows as that query."""

from pathlib import Path

import pytest

from readloom.cli import discover_jobs
from readloom.plans import sql
from tests.brute_force import stated
from tests.compare import assert_same_rows, collect_rows

JOBS = discover_jobs()
SQL_JOBS = sorted(
    path.stem for path in Path(sql.__file__).parent.glob("*.sql") if path.stem in JOBS
)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, site, name):
    expected = stated(name, site)
    assert expected
    assert_same_rows(collect_rows(JOBS[name](spark, site)), expected)
