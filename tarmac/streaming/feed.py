"""The status feed: reading it, cleaning it, and the aggregations over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalized_status, seconds_between, wall_clock_instant, instant_wall_clock
from tarmac.schema import FLIGHT_KEY, UPDATE_SCHEMA

# Files of the feed inside a delivery folder.
FEED_PATTERN = "flight_updates*.parquet"

# How far behind the newest event a message may arrive and still count.
LATENESS = "4 days"


# Files that one micro-batch of a stream takes at most.
FILES_PER_BATCH = 1000


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = FEED_PATTERN,
                     files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The feed files in ``folder`` as a stream, oldest files first.

    What matches ``pattern`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_feed(spark: SparkSession, folder: str, pattern: str = FEED_PATTERN) -> DataFrame:
    """The feed files in ``folder`` as a static DataFrame."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(f"{folder.rstrip('/')}/{pattern}")


def unique_messages(feed: DataFrame) -> DataFrame:
    """One row per ``update_id``; replays are identical, so any copy will do."""
    return feed.dropDuplicates(["update_id"])


def with_status(feed: DataFrame) -> DataFrame:
    """Adds ``status_norm`` (trimmed, upper case) and ``event_ts`` (event time as TIMESTAMP)."""
    return feed.withColumn("status_norm", normalized_status("status")).withColumn(
        "event_ts", wall_clock_instant("event_time")
    )


def _latest(value: Column, when: Column | None = None) -> Column:
    """Value of the message with the latest event time (larger id on ties)."""
    order = F.struct(F.col("event_time"), F.col("update_id"))
    return F.max_by(value, order if when is None else F.when(when, order))


def flight_state(messages: DataFrame) -> DataFrame:
    """Current state of each flight from its (deduplicated) messages.

    One aggregate per flight key, so it runs as a streaming aggregation whose
    state holds one row per flight: a late message about an earlier event
    never overwrites a newer one because the winner is chosen by event time.
    """
    m = with_status(messages)
    cancelled = F.col("status_norm") == "CANCELLED"
    return m.groupBy(*FLIGHT_KEY).agg(
        _latest(F.col("status_norm")).alias("status"),
        F.max("event_time").alias("status_time"),
        _latest(F.col("dep_delay"), F.col("dep_delay").isNotNull()).alias("dep_delay"),
        _latest(F.col("arr_delay"), F.col("arr_delay").isNotNull()).alias("arr_delay"),
        _latest(F.col("tail_num"), F.col("tail_num").isNotNull()).alias("tail_num"),
        _latest(F.col("cancellation_code"), cancelled).alias("cancellation_code"),
        _latest(F.col("dest")).alias("dest"),
        F.count(F.lit(1)).alias("messages"),
    )


STATUS_COLUMNS = [
    "carrier", "flight_num", "flight_date", "origin", "status", "status_time",
    "dep_delay", "arr_delay", "tail_num", "cancellation_code", "messages",
]


def late_update_counts(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Messages, late messages and worst lag per (origin, flight date)."""
    lag = seconds_between("event_time", "received_at")
    late = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at")) > late_after_seconds * 1_000_000
    return messages.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("late_messages"),
        F.max(lag).alias("max_lag_seconds"),
    )


def _flight_key() -> Column:
    return F.struct(*[F.col(c) for c in FLIGHT_KEY])


def departure_windows(messages: DataFrame, size: str = "1 hour") -> DataFrame:
    """Departures per origin and tumbling event-time hour.

    The set of flight keys per window is bounded by an airport's departures
    in one hour, so counting it with ``collect_set`` keeps state small.
    """
    m = with_status(messages).where(F.col("status_norm") == "DEPARTED")
    if m.isStreaming:
        m = m.withWatermark("event_ts", LATENESS)
    agg = m.groupBy("origin", F.window("event_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.size(F.collect_set(_flight_key())).cast("long").alias("flights"),
        F.avg("dep_delay").alias("mean_dep_delay"),
    )
    return agg.select(
        "origin",
        instant_wall_clock("w.start").alias("window_start"),
        instant_wall_clock("w.end").alias("window_end"),
        "messages", "flights", "mean_dep_delay",
    )


def cancellation_windows(messages: DataFrame, size: str = "3 hours", slide: str = "1 hour",
                         min_flights: int = 3) -> DataFrame:
    """Origins with ``min_flights`` or more distinct flights cancelled in a sliding window."""
    m = with_status(messages).where(F.col("status_norm") == "CANCELLED")
    if m.isStreaming:
        m = m.withWatermark("event_ts", LATENESS)
    agg = m.groupBy("origin", F.window("event_ts", size, slide).alias("w")).agg(
        F.size(F.collect_set(_flight_key())).cast("long").alias("cancelled_flights")
    )
    return agg.where(F.col("cancelled_flights") >= min_flights).select(
        "origin",
        instant_wall_clock("w.start").alias("window_start"),
        instant_wall_clock("w.end").alias("window_end"),
        "cancelled_flights",
    )


def activity_sessions(messages: DataFrame, gap: str = "3 hours") -> DataFrame:
    """Sessions of each aircraft's messages separated by ``gap`` of silence or more.

    Spark joins sessions that touch, so its sessions are closed one microsecond
    earlier and their end is moved back.

    Only the session bounds and the message count are kept, so the state of
    a streaming session window is constant per session however long an
    aircraft stays active; distinct flights are added by
    :func:`sessions_with_flights`.
    """
    m = with_status(messages).where(F.col("tail_num").isNotNull())
    if m.isStreaming:
        m = m.withWatermark("event_ts", LATENESS)
    shorter = F.session_window("event_ts", f"{gap} -1 microseconds")
    agg = m.groupBy("tail_num", shorter.alias("s")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    return agg.select(
        "tail_num",
        instant_wall_clock("s.start").alias("session_start"),
        (instant_wall_clock("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "messages",
    )


def sessions_with_flights(sessions: DataFrame, messages: DataFrame, gap: str = "3 hours") -> DataFrame:
    """Add to each session the number of distinct flights its messages are about.

    Each session is repeated once per calendar day it spans and joined with
    that day's messages of the aircraft, then flight keys are counted
    distinct per session.  The join key is (aircraft, day), so even an
    aircraft that is never quiet is split by day rather than sent whole to
    one task, and the distinct count is combined map-side.
    """
    last_event = F.col("session_end") - F.expr(f"INTERVAL {gap}")
    spans = sessions.select(
        "tail_num", "session_start", last_event.alias("last_event"),
        F.explode(F.sequence(F.to_date("session_start"), F.to_date(last_event))).alias("day"),
    )
    msgs = messages.where(F.col("tail_num").isNotNull()).select(
        "tail_num", "event_time", _flight_key().alias("flight"), F.to_date("event_time").alias("day")
    )
    inside = msgs.join(spans, ["tail_num", "day"]).where(
        (F.col("event_time") >= F.col("session_start")) & (F.col("event_time") <= F.col("last_event"))
    )
    counts = inside.groupBy("tail_num", "session_start").agg(F.count_distinct("flight").alias("flights"))
    return sessions.join(counts, ["tail_num", "session_start"], "left").select(
        "tail_num", "session_start", "session_end", "messages",
        F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"),
    )


__all__ = [
    "read_feed_stream",
    "read_feed",
    "unique_messages",
    "with_status",
    "flight_state",
    "late_update_counts",
    "departure_windows",
    "cancellation_windows",
    "activity_sessions",
    "sessions_with_flights",
    "STATUS_COLUMNS",
]
