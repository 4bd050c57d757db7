"""The eleven classic on-time analytics, plus the summed taxi-time variant.

Values the questions are usually asked with (the security code, the LAS-JFK
route, the January-March range, the 95th percentile, the 5-day half window)
are parameters with those defaults.  Each analytic reads only the frames it
is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import count_where, flight_date
from tarmac.operators import (
    calendar_moving_average,
    exact_percentiles,
    group_mean_line,
    pooled_role_mean,
    unmatched_rows,
)


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Flights per tail number, busiest first.

    Only non-NULL tail numbers are counted, so the NULL group is one row with
    count 0.  Ties are broken by tail number.
    """
    return (
        flights.groupBy("TailNum")
        .agg(F.count("TailNum").alias("count"))
        .orderBy(F.desc("count"), F.asc("TailNum"))
    )


def cancellations_by_reason(flights: DataFrame, code: str = "D") -> DataFrame:
    """Flight number and destination of every row with ``CancellationCode == code``.

    Repeated rows stay and the ``Cancelled`` flag is not consulted.
    """
    return flights.where(F.col("CancellationCode") == code).select("FlightNum", "Dest")


def max_weather_delay(flights: DataFrame, first_month: int = 1, last_month: int = 3) -> DataFrame:
    """Largest weather delay in months ``first_month..last_month`` of any year.

    Always one row (NULL when nothing qualifies).  The filter is on the bare
    ``Month`` column so it reaches the scan and prunes month partitions.
    """
    return flights.where(F.col("Month").between(first_month, last_month)).agg(
        F.max("WeatherDelay").alias("max_weather_delay")
    )


def idle_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Descriptions of carriers whose code appears on no flight."""
    return unmatched_rows(carriers, "Code", flights, "UniqueCarrier").select("Description")


def route_carriers(flights: DataFrame, carriers: DataFrame, origin: str = "LAS",
                   dest: str = "JFK") -> DataFrame:
    """Flights on one directed route per carrier name, most first.

    Codes sharing a description merge; flights of unknown carriers drop out,
    and a code listed twice counts its flights twice (inner-join semantics).
    The route filter runs before the join, so only the route's rows meet the
    small carrier table.
    """
    route = flights.where((F.col("Origin") == origin) & (F.col("Dest") == dest))
    return (
        route.join(carriers, route["UniqueCarrier"] == carriers["Code"], "inner")
        .groupBy("Description")
        .agg(F.count(F.lit(1)).alias("Num"))
        .orderBy(F.desc("Num"), F.asc("Description"))
    )


def taxi_time(flights: DataFrame) -> DataFrame:
    """Mean taxi time per airport, pooled over its roles as origin and destination.

    Each flight contributes ``(Origin, TaxiIn)`` and ``(Dest, TaxiOut)``; this
    pairing (taxi-in with the origin) is kept for comparability with earlier
    reports of this figure.  Shortest first, NULL first.
    """
    return pooled_role_mean(
        flights, [("Origin", "TaxiIn"), ("Dest", "TaxiOut")], "airport", "taxi"
    ).orderBy(F.asc_nulls_first("taxi"), F.asc("airport"))


def taxi_time_summed(flights: DataFrame) -> DataFrame:
    """Mean TaxiIn as origin plus mean TaxiOut as destination, for airports in both roles.

    One scan: rows are unpivoted into (airport, role, value) and aggregated
    once, instead of two aggregates joined back together.
    """
    obs = F.inline(
        F.array(
            F.struct(F.col("Origin").alias("a"), F.lit(0).alias("r"), F.col("TaxiIn").alias("v")),
            F.struct(F.col("Dest").alias("a"), F.lit(1).alias("r"), F.col("TaxiOut").alias("v")),
        )
    )
    per = (
        flights.select(obs)
        .where(F.col("a").isNotNull())
        .groupBy(F.col("a").alias("airport"))
        .agg(
            count_where(F.col("r") == 0).alias("as_origin"),
            count_where(F.col("r") == 1).alias("as_dest"),
            F.avg(F.when(F.col("r") == 0, F.col("v"))).alias("mean_in"),
            F.avg(F.when(F.col("r") == 1, F.col("v"))).alias("mean_out"),
        )
    )
    return (
        per.where((F.col("as_origin") > 0) & (F.col("as_dest") > 0))
        .select("airport", (F.col("mean_in") + F.col("mean_out")).alias("taxi"))
        .orderBy(F.asc_nulls_first("taxi"), F.asc("airport"))
    )


def median_distance(flights: DataFrame) -> DataFrame:
    """Exact median of ``Distance`` (linear interpolation at rank 0.5*(n-1))."""
    return exact_percentiles(flights, "Distance", [0.5], ["median_distance"])


def carrier_delay_percentile(flights: DataFrame, p: float = 0.95) -> DataFrame:
    """Exact ``p`` percentile of ``CarrierDelay``."""
    return exact_percentiles(flights, "CarrierDelay", [p], ["carrier_delay_p95"])


def cancellation_rate(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Share of departures cancelled per origin, for origins with a cancellation.

    One scan and one conditional aggregate (total and cancelled together), then
    an inner join with the airport dimension: codes without a dimension row
    drop out and a code on two rows gives two rows.
    """
    per_origin = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin")
        .agg(F.count(F.lit(1)).alias("total"), count_where(F.col("Cancelled") == 1).alias("cancelled"))
        .where(F.col("cancelled") > 0)
    )
    return (
        per_origin.join(airports, per_origin["Origin"] == airports["iata"], "inner")
        .select(
            airports["airport"],
            airports["city"],
            (F.col("cancelled") / F.col("total")).alias("percentage"),
        )
        .orderBy(F.desc("percentage"), F.desc("airport"))
    )


def delay_regression(flights: DataFrame, min_delay: int = 0, missing: str = "zero") -> DataFrame:
    """Line of mean weather delay on departure delay, one point per distinct delay."""
    return group_mean_line(flights, "DepDelay", "WeatherDelay", min_x=min_delay, missing=missing)


def delay_regression_drop_missing(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """:func:`delay_regression` with points of unknown mean weather delay left out."""
    return delay_regression(flights, min_delay=min_delay, missing="drop")


def delay_regression_by_carrier(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """:func:`delay_regression` fitted separately for each carrier."""
    return group_mean_line(
        flights.where(F.col("UniqueCarrier").isNotNull()),
        "DepDelay", "WeatherDelay", by=["UniqueCarrier"], min_x=min_delay,
    )


def daily_delay_sums(flights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum and count of non-NULL ``DepDelay`` per valid calendar date (and ``by``).

    Rows are grouped on the raw date parts first and the date is parsed once
    per group, so the string parse costs one evaluation per day, not per row.
    """
    per_day = flights.groupBy(*by, "Year", "Month", "DayofMonth").agg(
        F.sum("DepDelay").alias("delay_sum"), F.count("DepDelay").alias("delay_n")
    )
    return (
        per_day.withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
        .select(*by, "date", "delay_sum", "delay_n")
    )


def delay_moving_average(flights: DataFrame, days: int = 5) -> DataFrame:
    """Centred ``2*days+1``-day moving mean of departure delay, one row per date."""
    daily = daily_delay_sums(flights)
    return (
        calendar_moving_average(daily, "date", "delay_sum", "delay_n", days, days)
        .orderBy("date")
        .select(F.date_format("date", "yyyy-MM-dd").alias("date"), "moving_average")
    )


def trailing_week_delay_average(flights: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day moving mean of departure delay, one row per date."""
    daily = daily_delay_sums(flights)
    return (
        calendar_moving_average(daily, "date", "delay_sum", "delay_n", days - 1, 0)
        .orderBy("date")
        .select(F.date_format("date", "yyyy-MM-dd").alias("date"), "moving_average")
    )


def airport_delay_moving_average(flights: DataFrame, days: int = 5) -> DataFrame:
    """Centred moving mean of departure delay for each origin airport.

    The window is partitioned by origin and runs over one row per day, so even
    the busiest airport's partition holds at most a few hundred rows per year.
    """
    daily = daily_delay_sums(flights.where(F.col("Origin").isNotNull()), by=("Origin",))
    return calendar_moving_average(
        daily, "date", "delay_sum", "delay_n", days, days, by=["Origin"]
    ).select("Origin", "date", "moving_average")


__all__ = [
    "flights_per_aircraft",
    "cancellations_by_reason",
    "max_weather_delay",
    "idle_carriers",
    "route_carriers",
    "taxi_time",
    "taxi_time_summed",
    "median_distance",
    "carrier_delay_percentile",
    "cancellation_rate",
    "delay_regression",
    "delay_regression_drop_missing",
    "delay_regression_by_carrier",
    "delay_moving_average",
    "trailing_week_delay_average",
    "airport_delay_moving_average",
]
