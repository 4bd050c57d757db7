"""Feed jobs give the whole-feed result however delivery is split and restarted."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from tarmac.plans import result_sql
from tarmac.streaming import history, runs

from compare import rows_of, same_rows


def _deliver(table, folder, parts, first, last):
    n = table.num_rows
    for i in range(first, last):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(folder, f"flight_updates-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def feed(sample_dir):
    table = pq.read_table(os.path.join(sample_dir, "flight_updates.parquet")).sort_by("received_at")
    return table


def _oracle(table, name):
    con = duckdb.connect()
    con.register("flight_updates_arrow", table)
    con.execute("CREATE VIEW flight_updates AS SELECT * FROM flight_updates_arrow")
    return [tuple(r) for r in con.execute(result_sql(name)).fetchall()]


JOBS = {
    "updates_dedup": runs.clean_feed,
    "flight_status_latest": runs.flight_status,
    "flight_status_history": history.flight_status_history,
    "silent_flight_alerts": history.silent_flight_alerts,
    "late_update_report": runs.late_updates,
    "live_departure_delay_windows": runs.live_departure_windows,
    "cancellation_alerts": runs.cancellation_alerts,
    "aircraft_activity_sessions": runs.aircraft_sessions,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_two_deliveries_with_restart(spark, feed, name):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    state_dir = tempfile.mkdtemp(prefix="state-")
    _deliver(feed, feed_dir, 6, 0, 3)
    JOBS[name](spark, feed_dir, state_dir).count()
    _deliver(feed, feed_dir, 6, 3, 6)
    got = rows_of(JOBS[name](spark, feed_dir, state_dir))
    # A third run with nothing new must not change the result.
    again = rows_of(JOBS[name](spark, feed_dir, state_dir))
    want = _oracle(feed, name)
    assert same_rows(got, want) is None, same_rows(got, want)
    assert same_rows(again, want) is None


def test_replayed_file_is_dropped(spark, feed):
    # The same messages delivered again in a later file are replays.
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    state_dir = tempfile.mkdtemp(prefix="state-")
    _deliver(feed, feed_dir, 4, 0, 2)
    runs.clean_feed(spark, feed_dir, state_dir).count()
    pq.write_table(feed.slice(0, 100), os.path.join(feed_dir, "flight_updates-replay.parquet"))
    _deliver(feed, feed_dir, 4, 2, 4)
    got = runs.clean_feed(spark, feed_dir, state_dir)
    assert got.count() == got.select("update_id").distinct().count() == len(set(feed.column("update_id").to_pylist()))


def test_status_snapshots_keep_the_result(spark, feed):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    state_dir = tempfile.mkdtemp(prefix="state-")
    _deliver(feed, feed_dir, 8, 0, 4)
    runs.flight_status(spark, feed_dir, state_dir, snapshot_every=2).count()
    _deliver(feed, feed_dir, 8, 4, 8)
    got = rows_of(runs.flight_status(spark, feed_dir, state_dir, snapshot_every=2))
    assert os.path.isdir(os.path.join(state_dir, "snapshots"))
    want = _oracle(feed, "flight_status_latest")
    assert same_rows(got, want) is None, same_rows(got, want)
