"""Airport analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import count_where, flight_date, safe_ratio
from tarmac.operators import exact_percentiles, unmatched_rows
from tarmac.schema import CAUSE_COLUMNS


def _role_rows(flights: DataFrame) -> DataFrame:
    """Unpivot each flight into (airport, departures, arrivals) rows, one scan."""
    return flights.select(
        F.inline(
            F.array(
                F.struct(F.col("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("Dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        )
    ).where(F.col("airport").isNotNull())


def airport_traffic_both_roles(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and total movements per airport, busiest first."""
    per = _role_rows(flights).groupBy("airport").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )
    return per.withColumn("movements", F.col("departures") + F.col("arrivals")).orderBy(
        F.desc("movements"), "airport"
    )


def airport_degree(flights: DataFrame) -> DataFrame:
    """Distinct airports each airport sends flights to and receives flights from."""
    edges = (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .select("Origin", "Dest").distinct()
    )
    return _role_rows(edges).groupBy("airport").agg(
        F.sum("dep").cast("long").alias("out_degree"), F.sum("arr").cast("long").alias("in_degree")
    )


def idle_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport rows whose code no flight departs from or arrives at."""
    codes = flights.select(F.explode(F.array("Origin", "Dest")).alias("code"))
    return unmatched_rows(airports, "iata", codes, "code").select("iata", "airport")


def busiest_airport_days(flights: DataFrame) -> DataFrame:
    """For each origin, the date with the most departures (earliest on ties).

    Counts are formed per (origin, day) first; the winning day is picked with
    ``max_by`` in an aggregate, so no window has to sort an airport's days.
    """
    per_day = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin", "Year", "Month", "DayofMonth").agg(F.count(F.lit(1)).alias("departures"))
        .withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
    )
    best = F.max_by(
        F.struct("date", "departures"),
        F.struct(F.col("departures"), (-F.unix_date(F.col("date"))).alias("d")),
    )
    return per_day.groupBy("Origin").agg(best.alias("b")).select(
        "Origin", F.col("b.date").alias("date"), F.col("b.departures").alias("departures")
    )


def diversion_rate_by_origin(flights: DataFrame) -> DataFrame:
    """Share of flights diverted per origin, highest first."""
    per = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin")
        .agg(F.count(F.lit(1)).alias("flights"), count_where(F.col("Diverted") == 1).alias("diverted"))
    )
    return per.withColumn("rate", F.col("diverted") / F.col("flights")).orderBy(F.desc("rate"), "Origin")


def state_traffic_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, cancellation rate and mean departure delay per origin state.

    Flights are reduced to one row per origin before meeting the airport
    table, so the join and the state aggregate run on a few hundred rows.
    A code whose airport rows disagree on state counts once per state.
    """
    per_origin = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            count_where(F.col("Cancelled") == 1).alias("cancelled"),
            F.sum("DepDelay").alias("dep_sum"),
            F.count("DepDelay").alias("dep_n"),
        )
    )
    states = airports.select("iata", "state").distinct()
    joined = per_origin.join(states, per_origin["Origin"] == states["iata"], "inner")
    per_state = joined.groupBy("state").agg(
        F.sum("departures").alias("departures"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("dep_sum").alias("dep_sum"),
        F.sum("dep_n").alias("dep_n"),
    )
    return per_state.select(
        "state",
        "departures",
        (F.col("cancelled") / F.col("departures")).alias("cancel_rate"),
        safe_ratio(F.col("dep_sum"), F.col("dep_n")).alias("mean_dep_delay"),
    )


def carrier_market_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of departures at each origin."""
    per = (
        flights.where(F.col("Origin").isNotNull() & F.col("UniqueCarrier").isNotNull())
        .groupBy("Origin", "UniqueCarrier").agg(F.count(F.lit(1)).alias("departures"))
    )
    total = F.sum("departures").over(Window.partitionBy("Origin"))
    return per.withColumn("share", F.col("departures") / total)


def taxi_out_percentiles(flights: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of taxi-out minutes per departure airport."""
    return exact_percentiles(
        flights.where(F.col("Origin").isNotNull()), "TaxiOut", [0.5, 0.9], ["p50", "p90"],
        by=["Origin"], count_name="n",
    )


def delay_cause_share_by_airport(flights: DataFrame) -> DataFrame:
    """Share of each delay cause in the cause minutes of each origin."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CAUSE_COLUMNS]
    per = flights.where(F.col("Origin").isNotNull()).groupBy("Origin").agg(*sums)
    total = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    names = ["carrier_share", "weather_share", "nas_share", "security_share", "late_aircraft_share"]
    per = per.withColumn("total_minutes", total.cast("long")).where(F.col("total_minutes") > 0)
    return per.select(
        "Origin", "total_minutes",
        *[(F.col(c) / F.col("total_minutes")).alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
    )


def weekly_airport_delay_change(flights: DataFrame) -> DataFrame:
    """Week-over-week change of mean departure delay per origin (weeks start Monday)."""
    per_day = (
        flights.where(F.col("Origin").isNotNull())
        .groupBy("Origin", "Year", "Month", "DayofMonth")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("DepDelay").alias("s"), F.count("DepDelay").alias("c"))
        .withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
    )
    weekly = per_day.groupBy("Origin", F.trunc("date", "week").alias("week_start")).agg(
        F.sum("n").alias("flights"), F.sum("s").alias("s"), F.sum("c").alias("c")
    ).withColumn("mean_dep_delay", safe_ratio(F.col("s"), F.col("c")))
    prev = Window.partitionBy("Origin").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weekly.select(
        "Origin", "week_start", "flights", "mean_dep_delay",
        (F.col("mean_dep_delay") - F.first("mean_dep_delay").over(prev)).alias("change"),
    )
