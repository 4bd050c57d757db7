"""What each flight's status was at any past moment, and flights that went silent after departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import instant_wall_clock
from tarmac.schema import FLIGHT_KEY
from tarmac.streaming.feed import FILES_PER_BATCH, LATENESS, read_feed, read_feed_stream, unique_messages, with_status
from tarmac.streaming.runs import append_stream, upsert_by_batch

FINAL_STATUSES = ["ARRIVED", "DIVERTED", "CANCELLED"]


def status_periods(messages: DataFrame) -> DataFrame:
    """The periods in which each flight kept one status, from its (deduplicated) messages.

    Messages count in order of event time (smaller id on ties), whenever they
    arrived.  A period ends where the next one begins; the last one is open.
    Both windows and the aggregate share one shuffle by flight, and a window
    spills, so a flight with very many messages needs no memory of that size.
    """
    by_time = Window.partitionBy(*FLIGHT_KEY).orderBy("event_time", "update_id")
    before = F.lag(F.struct("status_norm")).over(by_time)
    changed = before.isNull() | ~before["status_norm"].eqNullSafe(F.col("status_norm"))
    periods = (
        with_status(messages).withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy(*FLIGHT_KEY, "period")
        .agg(F.first("status_norm").alias("status"), F.min("event_time").alias("valid_from"),
             F.count(F.lit(1)).alias("messages"))
    )
    next_start = F.lead("valid_from").over(Window.partitionBy(*FLIGHT_KEY).orderBy("period"))
    return periods.select(*FLIGHT_KEY, "period", "status", "valid_from", next_start.alias("valid_to"), "messages")


def flight_status_history(spark: SparkSession, feed_dir: str, state_dir: str,
                          files_per_batch: int | None = FILES_PER_BATCH, snapshot_every: int = 50) -> DataFrame:
    """Keep the status periods of every flight in a stored table; return the table.

    Each micro-batch stores its new messages and works out the periods of the
    flights that they are about anew, from all their messages so far.  Only
    stored messages of the same span of flight dates are read for that.  A late
    message may split a period but never leaves fewer of them, so the new
    periods replace all old ones of a flight.
    """
    stored = f"{state_dir}/messages"
    stream = unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch)).select(
        *FLIGHT_KEY, "event_time", "update_id", "status")

    def periods_of_touched_flights(batch: DataFrame, batch_id: int) -> DataFrame:
        folder = f"{stored}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        new = spark.read.schema(stream.schema).parquet(folder)
        first, last = new.agg(F.min("flight_date"), F.max("flight_date")).first()
        # A batch that is run again after a stop may not see later ones.
        known = spark.read.parquet(stored).where(
            (F.col("batch_id") <= batch_id) & F.col("flight_date").between(F.lit(first), F.lit(last)))
        return status_periods(known.join(new.select(*FLIGHT_KEY).distinct(), FLIGHT_KEY, "left_semi"))

    return upsert_by_batch(spark, stream, state_dir, "flight_status_history", [*FLIGHT_KEY, "period"], snapshot_every,
                           changed_rows=periods_of_touched_flights, schema=status_periods(stream).schema)


def departure_outcomes(messages: DataFrame, hours: int = 6) -> DataFrame:
    """Each DEPARTED message, and whether a final status followed within ``hours``.

    On a stream, an unanswered departure comes out once the watermark says that
    no answer can follow; an answered one may come out once for each answer.
    """
    m = with_status(messages)
    if m.isStreaming:
        m = m.withWatermark("event_ts", LATENESS)
    departures = m.where(F.col("status_norm") == "DEPARTED").select(*FLIGHT_KEY, "dest", "update_id", "event_ts")
    finals = m.where(F.col("status_norm").isin(FINAL_STATUSES)).select(
        *[F.col(c).alias(f"final_{c}") for c in FLIGHT_KEY], F.col("event_ts").alias("final_ts"))
    same_flight = [F.col(c) == F.col(f"final_{c}") for c in FLIGHT_KEY]
    in_time = F.col("final_ts").between(F.col("event_ts"), F.col("event_ts") + F.expr(f"INTERVAL {hours} HOURS"))
    return departures.join(finals, [*same_flight, in_time], "left").select(
        *FLIGHT_KEY, "dest", "update_id", instant_wall_clock("event_ts").alias("departed_at"),
        F.col("final_ts").isNotNull().alias("answered"))


def silent_flights(outcomes: DataFrame, feed_end: DataFrame, hours: int = 6) -> DataFrame:
    """Flights whose first departure in ``outcomes`` stayed unanswered for ``hours`` before ``feed_end``.

    ``feed_end`` is one row with the newest event time, ``newest``.
    """
    first = F.struct("departed_at", "update_id")
    flights = outcomes.groupBy(*FLIGHT_KEY, "departed_at", "update_id").agg(
        F.first("dest").alias("dest"), F.max("answered").alias("answered"),
    ).groupBy(*FLIGHT_KEY).agg(F.min_by(F.struct("dest", "departed_at", "answered"), first).alias("d"))
    over = F.col("d.departed_at") + F.expr(f"INTERVAL {hours} HOURS") <= F.col("newest")
    return flights.join(F.broadcast(feed_end), over & ~F.col("d.answered")).select(
        *FLIGHT_KEY, "d.dest", "d.departed_at")


def silent_flight_alerts(spark: SparkSession, feed_dir: str, state_dir: str,
                         files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Flights that departed and were not heard of again within six hours, one row each.

    The stream stores the outcome of a departure once no message that still
    counts can change it.  When the feed has been read to its end, departures
    after the last one stored as unanswered are joined with their answers in
    batch, from the messages since then.
    """
    stream = departure_outcomes(unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch)))
    outcomes = spark.read.parquet(append_stream(stream, state_dir, "silent_flight_alerts"))
    settled = outcomes.where(~F.col("answered")).agg(F.max("departed_at")).first()[0]
    feed = read_feed(spark, feed_dir)
    recent = feed if settled is None else feed.where(F.col("event_time") > F.lit(settled.isoformat(sep=" ")).cast("timestamp_ntz"))
    return silent_flights(outcomes.unionByName(departure_outcomes(unique_messages(recent))),
                          feed.agg(F.max("event_time").alias("newest")))
