"""Column expressions shared by the analytics (all JVM-side built-ins)."""

from tarmac.functions.columns import (
    calendar_date,
    flight_date,
    hhmm_minutes,
    normalized_status,
    nonblank,
    count_where,
    safe_ratio,
    wall_clock_instant,
    instant_wall_clock,
    seconds_between,
)

__all__ = [
    "calendar_date",
    "flight_date",
    "hhmm_minutes",
    "normalized_status",
    "nonblank",
    "count_where",
    "safe_ratio",
    "wall_clock_instant",
    "instant_wall_clock",
    "seconds_between",
]
