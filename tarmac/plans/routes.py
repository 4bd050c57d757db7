"""Route analytics: directed (Origin, Dest) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import count_where, safe_ratio


def _routes(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per directed route (both codes non-NULL), unordered."""
    return _routes(flights).groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))


def flights_per_route(flights: DataFrame) -> DataFrame:
    """Flights per directed route, busiest first."""
    return route_counts(flights).orderBy(F.desc("flights"), "Origin", "Dest")


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task ever sorts all routes; the rank is numbered on the k survivors.
    """
    order = [F.desc("flights"), F.asc("Origin"), F.asc("Dest")]
    top = route_counts(flights).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "Origin", "Dest", "flights"
    ).orderBy("rank")


def route_summary(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, cancellations, diversions and mean delays and distance."""
    return _routes(flights).groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(F.col("Cancelled") == 1).alias("cancelled"),
        count_where(F.col("Diverted") == 1).alias("diverted"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.avg("Distance").alias("mean_distance"),
    )


def route_year_over_year(flights: DataFrame, first_year: int = 2019, second_year: int = 2020) -> DataFrame:
    """Flights per route in two years and the change between them.

    The year filter reaches the scan (and prunes year partitions); both
    years are counted in the same aggregate.
    """
    rows = _routes(flights).where(F.col("Year").isin(first_year, second_year))
    per = rows.groupBy("Origin", "Dest").agg(
        count_where(F.col("Year") == first_year).alias("flights_first"),
        count_where(F.col("Year") == second_year).alias("flights_second"),
    )
    change = F.col("flights_second") - F.col("flights_first")
    return per.select(
        "Origin", "Dest", "flights_first", "flights_second",
        change.alias("change"),
        safe_ratio(change, F.col("flights_first")).alias("pct_change"),
    )


def contested_routes(flights: DataFrame) -> DataFrame:
    """Routes flown by two or more carriers, with carrier count and the top carrier's share.

    Flights are first reduced to one row per (route, carrier), so the second
    aggregate only sees a handful of rows per route.
    """
    per_carrier = (
        _routes(flights).where(F.col("UniqueCarrier").isNotNull())
        .groupBy("Origin", "Dest", "UniqueCarrier").agg(F.count(F.lit(1)).alias("n"))
    )
    per_route = per_carrier.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("n").alias("flights"), F.max("n").alias("top")
    )
    return per_route.where(F.col("carriers") >= 2).select(
        "Origin", "Dest", "carriers", "flights", (F.col("top") / F.col("flights")).alias("top_share")
    )


def schedule_padding(flights: DataFrame) -> DataFrame:
    """How far scheduled block time exceeds actual block time, per route and carrier."""
    rows = flights.where(
        (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
        & F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("UniqueCarrier").isNotNull()
        & F.col("CRSElapsedTime").isNotNull() & F.col("ActualElapsedTime").isNotNull()
    )
    return rows.groupBy("Origin", "Dest", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(F.col("CRSElapsedTime") - F.col("ActualElapsedTime")).alias("mean_padding"),
        F.avg((F.col("ActualElapsedTime") < F.col("CRSElapsedTime")).cast("double")).alias("early_share"),
    )
