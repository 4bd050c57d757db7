"""Table-agnostic operators: they take column names, so they work on any table."""

from tarmac.operators.aggregates import (
    exact_percentiles,
    group_mean_line,
    pooled_role_mean,
    unmatched_rows,
)
from tarmac.operators.windows import calendar_moving_average

__all__ = [
    "exact_percentiles",
    "group_mean_line",
    "pooled_role_mean",
    "unmatched_rows",
    "calendar_moving_average",
]
