"""Status history and silent flights on made-up messages with hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.schema import UPDATE_SCHEMA
from tarmac.streaming.history import flight_status_history, silent_flight_alerts

DAY = dt.datetime(2020, 5, 4)


def hour(h):
    return DAY + dt.timedelta(hours=h)


def deliver(spark, folder, name, *rows):
    """Made-up messages as one file of the feed: (id, hour of the event, flight number, status)."""
    known = [{"update_id": i, "received_at": hour(h), "event_time": hour(h), "carrier": "AA", "flight_num": number,
              "flight_date": DAY.date(), "origin": "LAS", "dest": f"D{i}", "status": status} for i, h, number, status in rows]
    frame = spark.createDataFrame([tuple(row.get(f.name) for f in UPDATE_SCHEMA) for row in known], UPDATE_SCHEMA)
    frame.coalesce(1).write.parquet(f"{folder}/flight_updates-{name}.parquet")


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "feed"), str(tmp_path / "state")


def periods(table):
    return [(r.flight_num, r.period, r.status, r.valid_from, r.valid_to, r.messages)
            for r in table.orderBy("flight_num", "period").collect()]


@pytest.mark.parametrize("snapshot_every", [1, 50])
def test_a_late_message_splits_a_stored_period(spark, folders, snapshot_every):
    feed, state = folders
    deliver(spark, feed, "a", (1, 1, 7, "SCHEDULED"), (2, 3, 7, "scheduled "), (3, 5, 7, "DEPARTED"), (9, 2, 8, "SCHEDULED"))
    got = periods(flight_status_history(spark, feed, state, snapshot_every=snapshot_every))
    other = (8, 1, "SCHEDULED", hour(2), None, 1)
    assert got == [(7, 1, "SCHEDULED", hour(1), hour(5), 2), (7, 2, "DEPARTED", hour(5), None, 1), other]
    # The replay of message 3 counts once.
    deliver(spark, feed, "b", (4, 2, 7, "CANCELLED"), (3, 5, 7, "DEPARTED"))
    want = [(7, 1, "SCHEDULED", hour(1), hour(2), 1), (7, 2, "CANCELLED", hour(2), hour(3), 1),
            (7, 3, "SCHEDULED", hour(3), hour(5), 1), (7, 4, "DEPARTED", hour(5), None, 1), other]
    assert periods(flight_status_history(spark, feed, state, snapshot_every=snapshot_every)) == want
    assert periods(flight_status_history(spark, feed, state, snapshot_every=snapshot_every)) == want


def test_silent_flights(spark, folders):
    feed, state = folders

    def alerts():
        return sorted((r.flight_num, r.dest, r.departed_at) for r in silent_flight_alerts(spark, feed, state).collect())

    deliver(spark, feed, "a",
            (1, 1, 1, "DEPARTED"), (2, 7, 1, "ARRIVED"),  # the sixth hour still counts
            (3, 1, 2, "DEPARTED"), (4, 7.01, 2, "ARRIVED"),
            (5, 0, 3, "CANCELLED"), (6, 1, 3, "departed"),  # only what follows the departure counts
            (7, 1, 4, "DEPARTED"), (8, 2, 4, "DEPARTED"), (9, 7.5, 4, "DIVERTED"),  # the first departure counts
            (10, 1, 5, "DEPARTED"), (11, 4, 6, "DEPARTED"))  # flight 6 has time until the tenth hour
    assert alerts() == [(2, "D3", hour(1)), (3, "D6", hour(1)), (4, "D7", hour(1)), (5, "D10", hour(1))]
    # A late arrival takes an alert back; the next messages are days later, so the rest becomes final.
    deliver(spark, feed, "b", (12, 6, 5, "ARRIVED"), (13, 200, 9, "SCHEDULED"))
    want = [(2, "D3", hour(1)), (3, "D6", hour(1)), (4, "D7", hour(1)), (6, "D11", hour(4))]
    assert alerts() == want
    deliver(spark, feed, "c", (14, 201, 9, "DEPARTED"), (15, 300, 10, "SCHEDULED"))
    want.append((9, "D14", hour(201)))
    assert alerts() == want
    assert alerts() == want
    # The stream itself has settled the old departures.
    settled = spark.read.parquet(f"{state}/table").where("not answered")
    assert {r.flight_num for r in settled.collect()} >= {2, 3, 4, 6}
