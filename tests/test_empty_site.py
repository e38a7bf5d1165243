"""Tests that every job returns an empty result instead of failing when the site has no data."""

import pytest

from readloom.cli import discover_jobs

JOBS = discover_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_returns_no_rows(spark, empty_site, name):
    assert JOBS[name](spark, empty_site).collect() == []
