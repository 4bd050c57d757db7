"""Flight analytics, grouped by theme.

Each function takes DataFrames (the flight table and, where needed, the
carrier and airport dimensions) plus parameters, and returns a lazy
DataFrame with the documented columns.  None of them collects rows,
registers views or changes session settings.  Where a result can be stated
in SQL, the SQL sits beside the code as ``<name>.sql`` (DuckDB dialect, over
tables named ``flights``, ``carriers``, ``airports``, ``ontime_csv`` and
``flight_updates``) and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement stating the result of analytic ``name``, if there is one."""
    res = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return res.read_text() if res.is_file() else None


def result_sql_names() -> list[str]:
    """Names of all analytics that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
