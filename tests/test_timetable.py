"""Hand-worked cases for the timetable analytics."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import timetable
from tarmac.schema import FLIGHT_SCHEMA

DAY = dt.date


@pytest.fixture(scope="module")
def flights(spark):
    """A table of made-up legs: date, carrier, number, origin, destination, scheduled departure, cancelled, delay."""

    def build(*legs):
        rows = []
        for date, carrier, number, origin, dest, departure, cancelled, delay in legs:
            known = {"Year": date[0], "Month": date[1], "DayofMonth": date[2], "DayOfWeek": 1, "UniqueCarrier": carrier, "FlightNum": number,
                     "Origin": origin, "Dest": dest, "CRSDepTime": departure, "Cancelled": cancelled, "Diverted": 0, "DepDelay": delay}
            rows.append(tuple(known.get(name) for name in FLIGHT_SCHEMA.names))
        return spark.createDataFrame(rows, FLIGHT_SCHEMA)

    return build


def test_a_pause_of_over_four_weeks_ends_a_period(flights):
    leg = lambda date, departure=900: (date, "AA", 1, "LAS", "JFK", departure, 0, 0)
    table = flights(leg((2019, 1, 7)), leg((2019, 1, 7)), leg((2019, 1, 9), 905), leg((2019, 2, 6), 905), leg((2019, 2, 6), 900),
                    leg((2019, 3, 7)), leg((2019, 2, 30)), ((2019, 1, 7), None, 1, "LAS", "JFK", 900, 0, 0))
    rows = sorted(map(tuple, timetable.timetable_rebuild(table).collect()))
    assert rows == [("AA", 1, "LAS", "JFK", DAY(2019, 1, 7), DAY(2019, 2, 6), 3, "13", 900),
                    ("AA", 1, "LAS", "JFK", DAY(2019, 3, 7), DAY(2019, 3, 7), 1, "4", 900)]


def test_next_flight_after_a_cancelled_one(flights):
    table = flights(
        ((2019, 1, 1), "AA", 1, "LAS", "JFK", 2300, 1, None), ((2019, 1, 1), "AA", 1, "LAS", "JFK", 2300, 1, None),
        ((2019, 1, 1), "BB", 2, "LAS", "JFK", 2300, 0, 0),  # leaves at the same minute: too late to change to
        ((2019, 1, 2), None, 1, "LAS", "JFK", 15, 0, 0), ((2019, 1, 2), "ZZ", 9, "LAS", "JFK", 15, 0, 0),
        ((2019, 1, 3), "AA", 1, "LAS", "JFK", 900, 1, None), ((2019, 1, 4), "AA", 1, "JFK", "LAS", 900, 0, 0))
    rows = sorted(map(tuple, timetable.cancelled_flight_rebooking(table).collect()))
    assert rows == [("AA", 1, "LAS", "JFK", DAY(2019, 1, 1), 2300, "ZZ", 9, DAY(2019, 1, 2), 15, 75),
                    ("AA", 1, "LAS", "JFK", DAY(2019, 1, 3), 900, None, None, None, None, None)]


def test_only_messages_received_by_the_cutoff_are_known(spark, flights):
    legs = flights(((2019, 1, 1), "AA", 1, "LAS", "JFK", 900, 0, 50), ((2019, 1, 1), "AA", 2, "LAS", "JFK", 100, 0, None))
    at = lambda hour, minute=0: dt.datetime(2019, 1, 1, hour, minute)
    messages = [(1, at(5), at(5), "scheduled ", 10), (1, at(6), at(5), "scheduled ", 10), (2, at(7), at(4), "CANCELLED", 20),
                (3, at(7), at(5), " departed", None), (4, at(7, 1), at(6), "ARRIVED", 99)]
    feed = spark.createDataFrame([("AA", 1, DAY(2019, 1, 1), "LAS", *m) for m in messages],
                                 "carrier string, flight_num int, flight_date date, origin string, update_id long, "
                                 "received_at timestamp_ntz, event_time timestamp_ntz, status string, dep_delay int")
    rows = timetable.predeparture_feed_state(legs, feed).select(F.col("flight_num"), "dep_delay", "known_status", "known_dep_delay", "known_messages")
    assert sorted(map(tuple, rows.collect())) == [(1, 50, "DEPARTED", 10, 3), (2, None, None, None, 0)]


def test_broken_connections_at_a_busy_hub(spark):
    """Made-up legs of one carrier through one hub, with delays of all sizes, equal the pairs formed one by one."""
    draw = random.Random(11)
    legs = []
    for _ in range(700):
        inbound, other = draw.random() < 0.5, draw.choice(["AAA", "BBB", "CCC", "HUB"])
        legs.append({
            "Year": 2019, "Month": 3, "DayofMonth": draw.choice([1, 2]), "UniqueCarrier": "XX", "FlightNum": draw.randrange(10_000),
            "Origin": other if inbound else "HUB", "Dest": "HUB" if inbound else other,
            "CRSDepTime": draw.randrange(24) * 100 + draw.randrange(60), "CRSArrTime": draw.randrange(24) * 100 + draw.randrange(60),
            "Cancelled": draw.choice([0] * 9 + [1]), "Diverted": draw.choice([0] * 19 + [1]),
            "DepDelay": draw.choice([None, -12, 0, 5, 70, 2_000_000_000]), "ArrDelay": draw.choice([None, -40, 0, 30, 100, 1500, 2_000_000_000])})
    table = spark.createDataFrame([tuple(leg.get(name) for name in FLIGHT_SCHEMA.names) for leg in legs + legs[:50]], FLIGHT_SCHEMA)
    minutes = lambda clock: clock // 100 * 60 + clock % 100
    want = {}
    for a in legs:
        for b in legs:
            gap = minutes(b["CRSDepTime"]) - minutes(a["CRSArrTime"])
            if a["DayofMonth"] == b["DayofMonth"] and a["Dest"] == b["Origin"] and a["Origin"] != b["Dest"] and 45 <= gap <= 180:
                counts = want.setdefault(a["Dest"], [0, 0, 0])
                counts[0] += 1
                if a["Cancelled"] or b["Cancelled"] or a["Diverted"]:
                    counts[1] += 1
                elif None not in (a["ArrDelay"], b["DepDelay"]) and gap + b["DepDelay"] - a["ArrDelay"] < 45:
                    counts[2] += 1
    rows = timetable.broken_connections(table).collect()
    assert {r.airport: [r.planned, r.lost_to_cancellation, r.lost_to_delay] for r in rows} == want
    assert all(want["HUB"])


def test_aircraft_booked_twice(spark):
    """Made-up legs: one over midnight, one that starts as another ends, equal copies and a cancelled one."""
    def leg(day, number, departs, arrives, elapsed, tail="N1", cancelled=0):
        known = {"Year": 2019, "Month": 1, "DayofMonth": day, "UniqueCarrier": "AA", "FlightNum": number, "Origin": "LAS", "Dest": "JFK",
                 "CRSDepTime": departs, "CRSArrTime": arrives, "CRSElapsedTime": elapsed, "TailNum": tail, "Cancelled": cancelled}
        return tuple(known.get(name) for name in FLIGHT_SCHEMA.names)

    table = spark.createDataFrame([
        leg(1, 1, 2200, 130, 200), leg(1, 1, 2200, 130, 200), leg(2, 2, 100, 500, 240), leg(2, 3, 500, 600, 60), leg(2, 4, 100, 500, 240, "n1"),
        leg(2, 5, 110, 500, 240, cancelled=1), leg(2, 6, 500, 530, 30), leg(30, 7, 2200, 1000, 1440), leg(30, 8, 900, 1000, None)], FLIGHT_SCHEMA)
    rows = timetable.aircraft_double_bookings(table).collect()
    assert sorted((r.tail_num, r.first_date, r.first_flight_num, r.second_date, r.second_flight_num, r.overlap_minutes) for r in rows) == [
        ("N1", DAY(2019, 1, 1), 1, DAY(2019, 1, 2), 2, 30), ("N1", DAY(2019, 1, 2), 3, DAY(2019, 1, 2), 6, 30)]
    # From 22:00 on, 10:00 is equally near on both sides of the next 22:00: the earlier one counts.
    leaves, arrives = timetable.scheduled_minutes()
    assert table.where("FlightNum = 7").select(arrives - leaves).first()[0] == 720


def test_broken_connections_sort_no_events_for_windows(spark, sample_dir):
    """Windows over every bit of the actual times took memory for many copies of each leg."""
    plan = timetable.broken_connections(spark.read.parquet(f"{sample_dir}/flights.parquet"))._jdf.queryExecution().toString()
    assert "Window" not in plan and "Generate" not in plan


def test_count_larger_equals_counting_one_by_one():
    draw = np.random.default_rng(3)
    values, than = draw.integers(-50, 50, 200), draw.integers(-60, 60, 90)
    start = draw.integers(0, 200, 90)
    end = np.minimum(200, start + draw.integers(0, 80, 90))
    want = [int((values[a:b] > t).sum()) for a, b, t in zip(start, end, than)]
    assert timetable.count_larger(values, start, end, than).tolist() == want
