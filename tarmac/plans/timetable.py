"""The planned timetable: what it was, what travellers knew of it, and what to fly after a cancellation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import flight_date, hhmm_minutes, nonblank, normalized_status
from tarmac.plans.quality import whole_rows_together


def timetable_rebuild(flights: DataFrame, pause_days: int = 28) -> DataFrame:
    """Each flight number's route with the periods it was served, its weekdays and usual departure time.

    A service is a carrier, flight number, origin and destination.  More than
    ``pause_days`` between two of its dates end a period.  ``usual_departure`` is
    the scheduled time found on most dates, of equals the earliest.
    """
    service = ["carrier", "flight_num", "origin", "dest"]
    dates = (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .select(F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"),
                F.col("Dest").alias("dest"), flight_date().alias("date"), F.col("CRSDepTime").alias("departure"))
        .where(F.col("date").isNotNull()).distinct()
    )
    order = Window.partitionBy(service).orderBy("date", "departure")
    gap = F.datediff("date", F.lag("date").over(order))
    periods = dates.withColumn("gap", gap).withColumn(
        "period", F.sum(F.when(F.col("gap") <= pause_days, 0).otherwise(1)).over(order))
    by_time = periods.groupBy(*service, "period", "departure").agg(
        F.count(F.lit(1)).alias("on"), F.count_if(F.coalesce(F.col("gap") > 0, F.lit(True))).alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.collect_set(F.weekday("date") + 1).alias("weekdays"))
    return by_time.groupBy(*service, "period").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("days").alias("days"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("weekdays")))), "").alias("weekdays"),
        F.min(F.struct(-F.col("on"), F.col("departure").alias("departure")))["departure"].alias("usual_departure")).drop("period")


def cancelled_flight_rebooking(flights: DataFrame) -> DataFrame:
    """For every cancelled flight the next flight flown on its route, and the minutes until it leaves.

    Flights flown are reduced to one for each route and minute first, so a busy
    route's window is bounded by the calendar.  Without a later flight the
    ``next_`` columns and ``wait_minutes`` are NULL.
    """
    route = ["Origin", "Dest"]
    legs = (
        flights.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
        .withColumn("departure", F.unix_date("date").cast("bigint") * 1440 + hhmm_minutes("CRSDepTime"))
    )
    flown = F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), F.struct(
        F.col("UniqueCarrier").isNull().alias("unknown"), F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"),
        F.col("date").alias("date"), F.col("CRSDepTime").alias("dep_time"), F.col("departure").alias("departure")))
    departures = legs.groupBy(*route, "departure").agg(F.min(flown).alias("flown"))
    later = Window.partitionBy(route).orderBy(F.desc("departure")).rowsBetween(Window.unboundedPreceding, -1)
    following = departures.select(*route, "departure", F.last("flown", ignorenulls=True).over(later).alias("next"))
    cancelled = legs.where(F.col("Cancelled") == 1).select("UniqueCarrier", "FlightNum", *route, "date", "CRSDepTime", "departure").distinct()
    return cancelled.join(following, [*route, "departure"]).select(
        F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"), "date", F.col("CRSDepTime").alias("crs_dep_time"), F.col("next.carrier").alias("next_carrier"),
        F.col("next.flight_num").alias("next_flight_num"), F.col("next.date").alias("next_date"),
        F.col("next.dep_time").alias("next_dep_time"), (F.col("next.departure") - F.col("departure")).alias("wait_minutes"))


def predeparture_feed_state(flights: DataFrame, updates: DataFrame, hours: int = 2) -> DataFrame:
    """What the status feed knew of each flight ``hours`` before its scheduled departure, beside what then happened.

    Only messages received by then count, each ``update_id`` once.  The known
    status is that of the latest event, the known delay the latest one given.
    """
    flight = ["carrier", "flight_num", "flight_date", "origin"]
    record = [*flight, "crs_dep_time", "cancelled", "dep_delay"]
    legs = (
        flights.where(F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull())
        .select(F.col("UniqueCarrier").alias("carrier"), F.col("FlightNum").alias("flight_num"), flight_date().alias("flight_date"),
                F.col("Origin").alias("origin"), F.col("CRSDepTime").alias("crs_dep_time"), F.col("Cancelled").alias("cancelled"),
                F.col("DepDelay").alias("dep_delay"))
        .where(F.col("flight_date").isNotNull()).distinct()
        .withColumn("cutoff", F.timestamp_add("MINUTE", hhmm_minutes("crs_dep_time") - 60 * hours, F.col("flight_date").cast("timestamp_ntz")))
    )
    messages = updates.select(*flight, "received_at", "event_time", "update_id", normalized_status().alias("status"),
                              F.col("dep_delay").alias("known_delay"))
    age = F.struct("event_time", "update_id")
    known = legs.join(messages, [*(legs[c] == messages[c] for c in flight), F.col("received_at") <= F.col("cutoff")], "left")
    return known.groupBy(*(legs[c] for c in record)).agg(
        F.max_by("status", F.when(F.col("update_id").isNotNull(), age)).alias("known_status"),
        F.max_by("known_delay", F.when(F.col("known_delay").isNotNull(), age)).alias("known_dep_delay"),
        F.count_distinct("update_id").alias("known_messages"))


def broken_connections(flights: DataFrame, min_connect: int = 45, max_connect: int = 180) -> DataFrame:
    """Planned same-carrier connections per airport and carrier, and how many a cancellation or a delay broke.

    A connection pairs an arriving leg with one that the timetable lets depart
    ``min_connect`` to ``max_connect`` minutes later, and not back to where the
    first came from.  It is lost to a delay if less than ``min_connect`` was left.

    Pairs are counted and never formed: a carrier's legs of one month meet in one group,
    and for each departure the arrivals in its span of the timetable are counted.
    """
    legs = whole_rows_together(flights.where(
        F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
        & F.col("CRSDepTime").isNotNull() & F.col("CRSArrTime").isNotNull()
    )).distinct().withColumn("date", flight_date()).where(F.col("date").isNotNull())
    cancelled = F.coalesce(F.col("Cancelled") == 1, F.lit(False))
    diverted = F.coalesce(F.col("Diverted") == 1, F.lit(False))
    departs, arrives = hhmm_minutes("CRSDepTime").cast("bigint"), hhmm_minutes("CRSArrTime").cast("bigint")
    planned = legs.select(
        F.col("UniqueCarrier").alias("carrier"), F.trunc("date", "month").alias("month"), F.dayofmonth("date").cast("bigint").alias("day"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        departs.alias("departs"), arrives.alias("arrives"), (~cancelled).alias("left"), (~(cancelled | diverted)).alias("came"),
        (departs + F.col("DepDelay")).alias("left_at"), (arrives + F.col("ArrDelay") + min_connect).alias("ready_at"))

    def of_one_month(legs: pd.DataFrame) -> pd.DataFrame:
        return connections_of_month(legs, min_connect, max_connect)

    months = planned.groupBy("carrier", "month").applyInPandas(
        of_one_month, "airport string, carrier string, planned bigint, flown bigint, lost_to_delay bigint")
    return months.groupBy("airport", "carrier").agg(
        F.sum("planned").alias("planned"), F.sum(F.col("planned") - F.col("flown")).alias("lost_to_cancellation"),
        F.sum("lost_to_delay").alias("lost_to_delay")).where("planned > 0")


def count_larger(values: np.ndarray, start: np.ndarray, end: np.ndarray, than: np.ndarray) -> np.ndarray:
    """For each i, how many of ``values[start[i]:end[i]]`` are larger than ``than[i]``.

    Of two numbers the larger has a 1 in the highest bit that differs.  Bit by bit
    the values are sorted into those with a 0 and those with a 1, and each range
    follows the values that still agree with its number.
    """
    if not len(values) or not len(than):
        return np.zeros(len(than), np.int64)
    least = min(values.min(), than.min())
    values, than, larger = values - least, than - least, np.zeros(len(than), np.int64)
    for bit in reversed(range(int(max(values.max(), than.max())).bit_length())):
        ones = (values >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        start0, end0, one = zeros[start], zeros[end], (than >> bit & 1).astype(bool)
        larger += np.where(one, 0, (end - start) - (end0 - start0))
        start, end = np.where(one, zeros[-1] + start - start0, start0), np.where(one, zeros[-1] + end - end0, end0)
        values = np.concatenate([values[~ones], values[ones]])
    return larger


def connections_of_month(legs: pd.DataFrame, min_connect: int, max_connect: int) -> pd.DataFrame:
    """Connections of one carrier in one month by airport: planned, with both legs flown, and lost to a delay."""
    codes, names = pd.factorize(pd.concat([legs["origin"], legs["dest"]]))
    origin, dest = codes[:len(legs)].astype(np.int64), codes[len(legs):].astype(np.int64)
    date, departs, arrives = (legs[c].to_numpy() for c in ("day", "departs", "arrives"))
    first = min(departs.min(), arrives.min()) - max_connect
    width = max(departs.max(), arrives.max()) - first + 1  # minutes of one place never reach into the next

    def count(arrivals: np.ndarray, departures: np.ndarray, delays: bool = False) -> np.ndarray:
        """Pairs by airport: all that meet there, less those that return to where they came from."""
        total = np.zeros(len(names), np.int64)
        for sign, came_to, leaves_from in ((1, dest, origin), (-1, dest * len(names) + origin, origin * len(names) + dest)):
            came_to, leaves_from = came_to * 32 + date, leaves_from * 32 + date
            place = came_to[arrivals] * width + arrives[arrivals] - first
            order = np.argsort(place, kind="stable")
            wanted = leaves_from[departures] * width + departs[departures] - first
            start = np.searchsorted(place[order], wanted - max_connect, "left")
            end = np.maximum(start, np.searchsorted(place[order], wanted - min_connect, "right"))
            pairs = end - start if not delays else count_larger(
                legs["ready_at"].to_numpy()[arrivals][order].astype(np.int64), start, end, legs["left_at"].to_numpy()[departures].astype(np.int64))
            np.add.at(total, origin[departures], sign * pairs)
        return total

    came, left = legs["came"].to_numpy(bool), legs["left"].to_numpy(bool)
    every = np.ones(len(legs), bool)
    found = pd.DataFrame({
        "airport": names, "carrier": legs["carrier"].iloc[0], "planned": count(every, every), "flown": count(came, left),
        "lost_to_delay": count(came & legs["ready_at"].notna().to_numpy(), left & legs["left_at"].notna().to_numpy(), delays=True)})
    return found[found["planned"] > 0]


def scheduled_minutes() -> tuple[Column, Column]:
    """When a leg is to leave and to arrive, in minutes since 1970 by the clocks of its airports.

    It arrives when the clock shows ``CRSArrTime`` nearest to ``CRSElapsedTime``
    minutes after it leaves, of two such moments at the earlier.
    """
    leaves = F.unix_date(flight_date()).cast("bigint") * 1440 + hhmm_minutes("CRSDepTime")
    expected = leaves + F.col("CRSElapsedTime")
    later = F.pmod(hhmm_minutes("CRSArrTime") - expected, F.lit(1440))
    return leaves, expected + F.when(later < 720, later).otherwise(later - 1440)


def aircraft_double_bookings(flights: DataFrame, slot_minutes: int = 180) -> DataFrame:
    """Pairs of legs that the timetable gives to one aircraft at the same time.

    The earlier leg is entered for every slot of the clock that it touches, the
    later one only for the slot that it starts in, so each pair meets once and a
    tail number with very many legs is split by time.
    """
    leg = ["TailNum", "UniqueCarrier", "FlightNum", "Origin", "Dest"]
    leaves, arrives = scheduled_minutes()
    legs = (
        flights.where((F.col("Cancelled") == 0) & nonblank("TailNum"))
        .select(*leg, flight_date().alias("date"), leaves.alias("start"), arrives.alias("end"))
        .where("end > start").groupBy(*leg, "start", "end").agg(F.min("date").alias("date"))
        .select(F.col("TailNum").alias("tail_num"), F.struct(  # in the order that tells the first leg of a pair from the second
            "start", F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
            F.col("UniqueCarrier").alias("carrier"), "end", "date").alias("leg"))
    )
    slot = lambda minute: F.floor(minute / slot_minutes)
    first = legs.select("tail_num", F.col("leg").alias("a"), F.explode(
        F.sequence(slot(F.col("leg.start")), slot(F.col("leg.end") - 1))).alias("slot"))
    second = legs.select("tail_num", F.col("leg").alias("b"), slot(F.col("leg.start")).alias("slot"))
    return first.join(second, ["tail_num", "slot"]).where("a < b and b.start < a.end").select(
        "tail_num", *(F.col(f"{side}.{name}").alias(f"{nth}_{name}") for side, nth in (("a", "first"), ("b", "second"))
                      for name in ("date", "carrier", "flight_num", "origin")),
        (F.least("a.end", "b.end") - F.col("b.start")).alias("overlap_minutes"))
