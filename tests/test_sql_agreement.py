"""Every analytic that has a SQL statement agrees with DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tarmac import jobs
from tarmac.plans import result_sql, result_sql_names

from compare import duck, rows_of, same_rows

NAMES = [n for n in result_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_fixture", ["sample_dir", "odd_dir"])
def test_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = [tuple(r) for r in duck(folder).execute(result_sql(name)).fetchall()]
    problem = same_rows(got, want)
    assert problem is None, f"{name}: {problem}"
