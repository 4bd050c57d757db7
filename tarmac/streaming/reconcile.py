"""Comparing the feed's last word on each flight with the flight record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flight_date
from tarmac.schema import FLIGHT_KEY


def compared_flights(flights: DataFrame, state: DataFrame) -> DataFrame:
    """One row per flight key on either side, with both versions and what differs.

    ``state`` is the current status of each flight.  A key may have several
    rows in the record; a value differs only if no row has it.  Repeated
    versions are collapsed in each task before the join, so a row that was
    recorded very often counts like any other.
    """
    record = (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull())
        .select(F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"),
                flight_date().alias("flight_date"), F.col("Origin").alias("origin"),
                F.struct("Cancelled", "Diverted", "DepDelay", "ArrDelay").alias("version"))
        .where(F.col("flight_date").isNotNull())
        .groupBy(*FLIGHT_KEY).agg(F.collect_set("version").alias("recorded"))
    )
    feed = state.select(*FLIGHT_KEY, "status", "dep_delay", "arr_delay", F.lit(True).alias("in_feed"))
    implies = lambda status: F.coalesce(F.col("status") == status, F.lit(False)).cast("int")
    none_has = lambda test: ~F.exists("recorded", lambda v: F.coalesce(test(v), F.lit(False)))
    both = F.col("in_feed").isNotNull() & F.col("recorded").isNotNull()
    return record.join(feed, FLIGHT_KEY, "full").select(
        *FLIGHT_KEY, "status", "dep_delay", "arr_delay", "recorded",
        F.col("in_feed").isNotNull().alias("in_feed"), F.col("recorded").isNotNull().alias("in_record"),
        (both & none_has(lambda v: (v["Cancelled"] == implies("CANCELLED")) & (v["Diverted"] == implies("DIVERTED"))))
        .alias("outcome_differs"),
        (both & F.col("dep_delay").isNotNull() & none_has(lambda v: v["DepDelay"] == F.col("dep_delay")))
        .alias("dep_delay_differs"),
        (both & F.col("arr_delay").isNotNull() & none_has(lambda v: v["ArrDelay"] == F.col("arr_delay")))
        .alias("arr_delay_differs"),
    )


def differing_flights(compared: DataFrame) -> DataFrame:
    """Flights on both sides whose versions disagree."""
    return compared.where("outcome_differs or dep_delay_differs or arr_delay_differs").drop("in_feed", "in_record")


def reconciliation(compared: DataFrame) -> DataFrame:
    """Per carrier and month, on which side flights are found and how many disagree."""
    count = lambda condition, name: F.count_if(F.expr(condition)).alias(name)
    return compared.groupBy("carrier", F.trunc("flight_date", "month").alias("month")).agg(
        count("in_feed and not in_record", "feed_only"), count("in_record and not in_feed", "record_only"),
        count("in_feed and in_record", "in_both"), count("outcome_differs", "outcome_differs"),
        count("dep_delay_differs", "dep_delay_differs"), count("arr_delay_differs", "arr_delay_differs"))
