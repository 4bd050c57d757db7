"""Carrier analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import count_where, flight_date, nonblank, safe_ratio
from tarmac.operators import exact_percentiles
from tarmac.schema import CAUSE_COLUMNS


def _flying(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("UniqueCarrier").isNotNull())


def carrier_names(carriers: DataFrame) -> DataFrame:
    """One name per carrier code (the smallest description if a code repeats)."""
    return carriers.where(F.col("Code").isNotNull()).groupBy("Code").agg(
        F.min("Description").alias("carrier_name")
    )


def carrier_cancellation_rate(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cancellation rate per flying carrier with its name, highest first."""
    per = _flying(flights).groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"), count_where(F.col("Cancelled") == 1).alias("cancelled")
    )
    names = carrier_names(carriers)
    return (
        per.join(names, per["UniqueCarrier"] == names["Code"], "left")
        .select(
            "UniqueCarrier", "carrier_name", "flights", "cancelled",
            (F.col("cancelled") / F.col("flights")).alias("rate"),
        )
        .orderBy(F.desc("rate"), "UniqueCarrier")
    )


def _tail() -> Column:
    return F.when(nonblank("TailNum"), F.col("TailNum"))


def distinct_tails_by_carrier(flights: DataFrame) -> DataFrame:
    """Exact distinct aircraft and flights per carrier."""
    return _flying(flights).groupBy("UniqueCarrier").agg(
        F.count_distinct(_tail()).alias("tails"), F.count(F.lit(1)).alias("flights")
    )


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per carrier (HyperLogLog++, ``rsd`` relative error).

    The sketch has a fixed size per carrier and merges map-side, so it costs
    one pass and no shuffle of tail numbers, however long the history.
    """
    return _flying(flights).groupBy("UniqueCarrier").agg(
        F.approx_count_distinct(_tail(), rsd).alias("approx_tails")
    )


def _performance(flights: DataFrame, keys: list[str]) -> DataFrame:
    completed = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("ArrDelay").isNotNull()
    rows = flights
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scheduled"),
        count_where(F.col("Cancelled") == 1).alias("cancelled"),
        count_where(F.col("Diverted") == 1).alias("diverted"),
        count_where(completed).alias("completed"),
        count_where(completed & (F.col("ArrDelay") < 15)).alias("on_time"),
    ).withColumn("on_time_rate", safe_ratio(F.col("on_time"), F.col("completed")))


def carrier_on_time_performance(flights: DataFrame) -> DataFrame:
    """Monthly scheduled, cancelled, diverted, completed and on-time flights per carrier."""
    return _performance(flights, ["UniqueCarrier", "Year", "Month"])


def carrier_rank_by_month(flights: DataFrame) -> DataFrame:
    """Dense rank of carriers within each month by on-time arrival rate.

    The window is partitioned by month and sees one row per carrier.
    """
    perf = _performance(flights, ["Year", "Month", "UniqueCarrier"]).where(F.col("completed") > 0)
    w = Window.partitionBy("Year", "Month").orderBy(F.desc("on_time_rate"))
    return perf.select(
        "Year", "Month", "UniqueCarrier", "completed", "on_time_rate",
        F.dense_rank().over(w).cast("int").alias("rank"),
    )


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Monthly minutes of arrival delay per cause for each carrier."""
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    rows = flights.where(
        F.col("UniqueCarrier").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull()
    )
    return rows.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count("CarrierDelay").alias("late_flights"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
    )


def delay_quantiles_by_carrier(flights: DataFrame) -> DataFrame:
    """Exact arrival-delay percentiles (50, 90, 95, 99) per carrier."""
    return exact_percentiles(
        _flying(flights), "ArrDelay", [0.5, 0.9, 0.95, 0.99], ["p50", "p90", "p95", "p99"],
        by=["UniqueCarrier"], count_name="n",
    )


def cumulative_flights_by_carrier(flights: DataFrame) -> DataFrame:
    """Flights per carrier and day with the year-to-date running count.

    Days are formed first; the running sum is a window per (carrier, year)
    over at most 366 rows.
    """
    per_day = (
        _flying(flights)
        .groupBy("UniqueCarrier", "Year", "Month", "DayofMonth").agg(F.count(F.lit(1)).alias("flights"))
        .withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
    )
    w = (
        Window.partitionBy("UniqueCarrier", F.year("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select("UniqueCarrier", "date", "flights", F.sum("flights").over(w).alias("year_to_date"))


def tail_carrier_conflicts(flights: DataFrame) -> DataFrame:
    """Tail numbers flown under two or more carrier codes."""
    pairs = (
        _flying(flights).where(nonblank("TailNum"))
        .groupBy("TailNum", "UniqueCarrier").agg(F.count(F.lit(1)).alias("n"))
    )
    per = pairs.groupBy("TailNum").agg(F.count(F.lit(1)).alias("carriers"), F.sum("n").alias("flights"))
    return per.where(F.col("carriers") >= 2)
