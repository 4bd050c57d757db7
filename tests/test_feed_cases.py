"""Feed jobs on made-up messages with hand-worked results, stored in files and folders, with failing reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tarmac.schema import UPDATE_SCHEMA
from tarmac.sources import incremental, tables
from tarmac.streaming import runs
from tarmac.streaming.feed import activity_sessions, cancellation_windows, read_feed

DAY = dt.datetime(2020, 5, 4)


def messages(spark, *rows):
    """Made-up messages: (id, hour of the day, flight number, tail number, status)."""
    known = [{"update_id": i, "received_at": DAY + dt.timedelta(hours=hour), "event_time": DAY + dt.timedelta(hours=hour),
              "carrier": "AA", "flight_num": number, "flight_date": DAY.date(), "origin": "LAS", "dest": "JFK",
              "tail_num": tail, "status": status} for i, hour, number, tail, status in rows]
    return spark.createDataFrame([tuple(row.get(f.name) for f in UPDATE_SCHEMA) for row in known], UPDATE_SCHEMA)


def test_a_gap_of_three_hours_starts_a_session(spark):
    microsecond = 1 / 3_600_000_000
    feed = messages(spark, (1, 1, 1, "N1", "DEPARTED"), (2, 4, 2, "N1", "ARRIVED"), (3, 7 - microsecond, 3, "N1", "ARRIVED"))
    got = sorted(tuple(r) for r in activity_sessions(feed).collect())
    hour = lambda h: DAY + dt.timedelta(hours=h)
    assert got == [("N1", hour(1), hour(4), 1), ("N1", hour(4), hour(10) - dt.timedelta(microseconds=1), 2)]


def test_alerts_for_three_flights_in_three_hours(spark):
    feed = messages(spark, (1, 5.5, 1, None, "CANCELLED"), (2, 6.5, 2, None, "cancelled "), (3, 7.5, 3, None, "CANCELLED"),
                    (4, 7.6, 3, None, "CANCELLED"), (5, 12, 4, None, "CANCELLED"), (6, 6, 9, None, "DEPARTED"))
    got = [(r.window_start.hour, r.cancelled_flights) for r in cancellation_windows(feed).collect()]
    assert got == [(5, 3)]


JOBS = {
    "clean_feed": runs.clean_feed, "flight_status": runs.flight_status, "late_updates": runs.late_updates,
    "live_departure_windows": runs.live_departure_windows, "aircraft_sessions": runs.aircraft_sessions,
}


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    """The same feed as one file and as a folder of parts."""
    folder = tempfile.mkdtemp(prefix="feed-")
    read_feed(spark, sample_dir).repartition(4).write.parquet(f"{folder}/flight_updates.parquet")
    return sample_dir, folder


def test_batch_reads_files_and_folders(spark, stored):
    assert len({read_feed(spark, folder).count() for folder in stored}) == 1


@pytest.mark.parametrize("name", sorted(JOBS))
def test_streams_read_files_and_folders(spark, stored, name):
    results = [sorted(map(str, JOBS[name](spark, folder, tempfile.mkdtemp(prefix="state-")).drop("mean_dep_delay").collect()))
               for folder in stored]
    assert results[0] == results[1] and results[0]


def failing_once(monkeypatch, module, part):
    """Make the first read of a path with ``part`` in it fail like a storage timeout."""
    real, failed = tables.read_if_written, []

    def read(spark, path, *args):
        if part in path and not failed:
            failed.append(path)
            raise TimeoutError(path)
        return real(spark, path, *args)

    monkeypatch.setattr(module, "read_if_written", read)


def test_failed_read_of_the_status_table(spark, sample_dir, monkeypatch):
    state = tempfile.mkdtemp(prefix="state-")
    want = sorted(map(str, runs.flight_status(spark, sample_dir, state).collect()))
    failing_once(monkeypatch, runs, "/table")
    with pytest.raises(TimeoutError):
        runs.flight_status(spark, sample_dir, state)
    assert sorted(map(str, runs.flight_status(spark, sample_dir, state).collect())) == want


def test_failed_read_of_the_ledger(spark, sample_dir, monkeypatch):
    lines = spark.read.parquet(os.path.join(sample_dir, "ontime_csv.parquet"))
    table = tempfile.mkdtemp(prefix="incr-")
    want = incremental.load_new_files(spark, lines, table).count()
    failing_once(monkeypatch, incremental, "/ledger")
    with pytest.raises(TimeoutError):
        incremental.load_new_files(spark, lines, table)
    assert incremental.load_new_files(spark, lines, table).count() == want > 0


def test_missing_paths_only_are_not_written(spark, tmp_path):
    assert tables.read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        tables.read_if_written(spark, str(tmp_path / "bad"))
