"""Every job runs to completion on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from tarmac import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rows = df.collect()
    assert df.columns and isinstance(rows, list)
