"""Window operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_moving_average(daily: DataFrame, date_col: str, sum_col: str, count_col: str,
                            before: int, after: int, by: Sequence[str] = (),
                            name: str = "moving_average") -> DataFrame:
    """Mean over a calendar-day frame ``[date - before, date + after]``.

    ``daily`` holds one row per (group, date) with the sum and count of the
    values of that day, so the window runs over at most one row per day and
    the mean is over values, not over daily means.  The frame is a range on
    ``unix_date``: it shrinks at the ends and over gaps.  Without ``by`` the
    window has no partition key, which is safe only because the input was
    reduced to days first (a few hundred rows per year).
    """
    w = Window.orderBy(F.unix_date(F.col(date_col))).rangeBetween(-before, after)
    if by:
        w = Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-before, after)
    total = F.sum(F.col(sum_col)).over(w)
    count = F.sum(F.col(count_col)).over(w)
    return daily.withColumn(name, F.try_divide(total.cast("double"), count.cast("double")))
