"""Applying the feed to the flight table, and validating feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flight_date, normalized_status
from tarmac.schema import FEED_STATUSES, FLIGHT_COLUMNS, FLIGHT_FIELDS
from tarmac.streaming.feed import flight_state, unique_messages

def apply_updates_to_flights(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge each flight's latest feed state into the flight table.

    Flight rows matching a feed key (carrier, number, origin, date) take the
    feed's cancellation, diversion and latest delays; keys matching no row
    are inserted once, built from the feed.  The state has one row per
    flight key, so the merge is a left join on four columns and an anti-join
    for the inserts: no key is hot (one flight per carrier, number, origin
    and day).  Applying the same feed to the merged table changes nothing.
    """
    state = flight_state(unique_messages(feed)).select(
        F.col("carrier").alias("u_carrier"), F.col("flight_num").alias("u_num"),
        F.col("flight_date").alias("u_date"), F.col("origin").alias("u_origin"),
        F.col("dest").alias("u_dest"), F.col("status").alias("u_status"),
        F.col("dep_delay").alias("u_dep"), F.col("arr_delay").alias("u_arr"),
        F.col("tail_num").alias("u_tail"), F.col("cancellation_code").alias("u_code"),
    )
    keyed = flights.withColumn("__date", flight_date())
    on = (
        (keyed["UniqueCarrier"] == state["u_carrier"]) & (keyed["FlightNum"] == state["u_num"])
        & (keyed["Origin"] == state["u_origin"]) & (keyed["__date"] == state["u_date"])
    )
    joined = keyed.join(state, on, "left")
    matched = F.col("u_status").isNotNull()
    cancelled = matched & (F.col("u_status") == "CANCELLED")
    diverted = matched & (F.col("u_status") == "DIVERTED")
    updates = {
        "Cancelled": F.when(cancelled, F.lit(1)).otherwise(F.col("Cancelled")),
        "CancellationCode": F.when(cancelled, F.col("u_code")).otherwise(F.col("CancellationCode")),
        "Diverted": F.when(diverted, F.lit(1)).otherwise(F.col("Diverted")),
        "DepDelay": F.coalesce(F.col("u_dep"), F.col("DepDelay")),
        "ArrDelay": F.coalesce(F.col("u_arr"), F.col("ArrDelay")),
    }
    updated = joined.select(*[updates.get(c, F.col(c)).alias(c) for c in FLIGHT_COLUMNS])

    keys = keyed.where(F.col("__date").isNotNull()).select(
        "UniqueCarrier", "FlightNum", "Origin", "__date"
    ).distinct()
    new = state.join(
        keys,
        (keys["UniqueCarrier"] == state["u_carrier"]) & (keys["FlightNum"] == state["u_num"])
        & (keys["Origin"] == state["u_origin"]) & (keys["__date"] == state["u_date"]),
        "left_anti",
    )
    built = {
        "Year": F.year("u_date"),
        "Month": F.month("u_date"),
        "DayofMonth": F.dayofmonth("u_date"),
        "DayOfWeek": F.weekday("u_date") + 1,
        "UniqueCarrier": F.col("u_carrier"),
        "FlightNum": F.col("u_num"),
        "Origin": F.col("u_origin"),
        "Dest": F.col("u_dest"),
        "TailNum": F.col("u_tail"),
        "DepDelay": F.col("u_dep"),
        "ArrDelay": F.col("u_arr"),
        "CancellationCode": F.col("u_code"),
        "Cancelled": F.when(F.col("u_status") == "CANCELLED", 1).otherwise(0),
        "Diverted": F.when(F.col("u_status") == "DIVERTED", 1).otherwise(0),
    }
    types = dict(FLIGHT_FIELDS)
    inserted = new.select(*[built.get(c, F.lit(None)).cast(types[c]).alias(c) for c in FLIGHT_COLUMNS])
    return updated.unionByName(inserted)


def feed_violations(feed: DataFrame, carriers: DataFrame, airports: DataFrame,
                    late_after_seconds: int = 3600) -> DataFrame:
    """One row per (update_id, reason) a distinct message fails.

    Code lookups are left joins against the distinct dimension codes, which
    the planner broadcasts when small; this works on a stream as well
    (stream-static joins), so messages can be checked as they arrive.
    """
    msgs = unique_messages(feed).withColumn("status_norm", normalized_status("status"))
    carrier_codes = carriers.where(F.col("Code").isNotNull()).select(F.col("Code").alias("__c")).distinct()
    airport_codes = airports.select(F.col("iata").alias("__a")).where(F.col("__a").isNotNull()).distinct()
    origin_ok = airport_codes.select(F.col("__a").alias("__o"), F.lit(True).alias("__origin_ok"))
    dest_ok = airport_codes.select(F.col("__a").alias("__d"), F.lit(True).alias("__dest_ok"))
    carrier_ok = carrier_codes.select("__c", F.lit(True).alias("__carrier_ok"))
    checked = (
        msgs.join(carrier_ok, msgs["carrier"] == carrier_ok["__c"], "left")
        .join(origin_ok, F.col("origin") == F.col("__o"), "left")
        .join(dest_ok, F.col("dest") == F.col("__d"), "left")
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    rules = {
        "bad_status": ~F.col("status_norm").isin(*FEED_STATUSES),
        "unnormalized_status": F.col("status") != F.col("status_norm"),
        "unknown_carrier": F.col("__carrier_ok").isNull(),
        "unknown_airport": F.col("__origin_ok").isNull() | F.col("__dest_ok").isNull(),
        "time_order": F.col("event_time") > F.col("received_at"),
        "missing_code": (F.col("status_norm") == "CANCELLED") & F.col("cancellation_code").isNull(),
        "late": lag_us > late_after_seconds * 1_000_000,
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return checked.select("update_id", F.explode(reasons).alias("reason"))


def clean_messages(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Distinct messages of ``feed`` without any of ``violations``, passed on to downstream jobs."""
    return unique_messages(feed.join(violations.select("update_id").distinct(), "update_id", "left_anti"))
