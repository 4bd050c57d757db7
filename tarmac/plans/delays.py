"""Delay and cancellation analytics over the calendar and the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import count_where
from tarmac.plans.classic import daily_delay_sums


def arrival_delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Arrival delays counted in ``width``-minute bins (bin -15 holds -15..-1)."""
    bin_start = (F.floor(F.col("ArrDelay") / width) * width).cast("int")
    return (
        flights.where(F.col("ArrDelay").isNotNull())
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Flights, mean departure delay and late share by scheduled departure hour."""
    hour = F.pmod(F.floor(F.col("CRSDepTime") / 100), F.lit(24)).cast("int")
    return flights.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg((F.col("DepDelay") >= 15).cast("double")).alias("late_share"),
    )


def day_of_week_delays(flights: DataFrame) -> DataFrame:
    """Flights, cancellation rate and mean arrival delay by stored day of week."""
    return flights.groupBy("DayOfWeek").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("Cancelled") == 1).cast("double")).alias("cancel_rate"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
    )


def monthly_cancellations_by_code(flights: DataFrame) -> DataFrame:
    """Monthly flights and cancellations per reason code, one column per code."""
    cancelled = F.col("Cancelled") == 1
    code = F.col("CancellationCode")
    known = ["A", "B", "C", "D"]
    return (
        flights.where(F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            *[count_where(cancelled & (code == c)).alias(f"code_{c.lower()}") for c in known],
            count_where(cancelled & (code.isNull() | ~code.isin(*known))).alias("code_other"),
        )
    )


def monthly_weather_delay(flights: DataFrame) -> DataFrame:
    """Longest and mean weather delay and weather-delayed flights per month."""
    return (
        flights.where(F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.max("WeatherDelay").alias("max_weather_delay"),
            F.avg("WeatherDelay").alias("mean_weather_delay"),
            count_where(F.col("WeatherDelay") > 0).alias("weather_delayed"),
        )
    )


def daily_delay_anomalies(flights: DataFrame, baseline_days: int = 28, min_days: int = 7,
                          threshold: float = 3.0) -> DataFrame:
    """Days whose mean departure delay lies ``threshold`` deviations from the prior weeks.

    The baseline is the daily means of the ``baseline_days`` before each date
    (a calendar range frame over one row per day).
    """
    daily = (
        daily_delay_sums(flights)
        .where(F.col("delay_n") > 0)
        .select("date", (F.col("delay_sum") / F.col("delay_n")).alias("mean_dep_delay"))
    )
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-baseline_days, -1)
    scored = daily.select(
        "date",
        "mean_dep_delay",
        F.avg("mean_dep_delay").over(w).alias("baseline_mean"),
        F.stddev_pop("mean_dep_delay").over(w).alias("baseline_std"),
        F.count("mean_dep_delay").over(w).alias("baseline_days"),
    ).withColumn("z", (F.col("mean_dep_delay") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(
        (F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0) & (F.abs("z") >= threshold)
    ).select("date", "mean_dep_delay", "baseline_mean", "baseline_std", "z")


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per origin.

    ``percentile_approx`` keeps a fixed-size quantile summary per origin (rank
    error about 1/``accuracy``), so a hot origin costs no more memory than a
    quiet one.
    """
    q = F.percentile_approx("DepDelay", [0.5, 0.9, 0.99], accuracy)
    per = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin")
        .agg(F.count("DepDelay").alias("n"), q.alias("q"))
    )
    return per.select(
        "Origin", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_median_distance(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median distance, an actual value within about 1/``accuracy`` rank error."""
    return flights.agg(F.percentile_approx("Distance", 0.5, accuracy).cast("double").alias("approx_median"))


def security_cancellations_ranked(flights: DataFrame, code: str = "D") -> DataFrame:
    """Cancellations for ``code`` per flight number and destination, most first."""
    return (
        flights.where(F.col("CancellationCode") == code)
        .groupBy("FlightNum", "Dest")
        .agg(F.count(F.lit(1)).alias("cancellations"))
        .orderBy(F.desc("cancellations"), "FlightNum", "Dest")
    )


__all__ = [
    "arrival_delay_histogram",
    "hourly_delay_profile",
    "day_of_week_delays",
    "monthly_cancellations_by_code",
    "monthly_weather_delay",
    "daily_delay_anomalies",
    "approx_delay_quantiles",
    "approx_median_distance",
    "security_cancellations_ranked",
]
