"""Running the feed jobs as restartable streams with exactly-once sinks.

Each job keeps a checkpoint and its output table under ``state_dir``.  A run
processes the feed files not yet seen (``Trigger.AvailableNow``) and stops;
running it again after a crash, or after more files arrive, resumes from the
checkpoint.  The returned DataFrame is the job's final table read back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.schema import FLIGHT_KEY
from tarmac.sources import read_if_written
from tarmac.streaming.feed import (
    FILES_PER_BATCH,
    STATUS_COLUMNS,
    activity_sessions,
    cancellation_windows,
    departure_windows,
    flight_state,
    late_update_counts,
    read_feed,
    sessions_with_flights,
    read_feed_stream,
    unique_messages,
)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def upsert_by_batch(spark: SparkSession, stream: DataFrame, state_dir: str, name: str,
                    keys: Sequence[str], snapshot_every: int = 50,
                    changed_rows: Callable[[DataFrame, int], DataFrame] | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """Run an update-mode stream into a keyed table versioned by micro-batch id.

    Each micro-batch's changed rows are written to ``table/batch_id=<id>``,
    replacing that folder, so a batch replayed after a failure overwrites
    its own output instead of adding to it.  The current table is the row of
    the highest batch id per key.  Once ``snapshot_every`` batches have
    accumulated since the last snapshot, the current table is written as a
    snapshot and recorded in a snapshot log (the record is the commit), so
    reads cost one snapshot plus the batches after it.  Returns the current
    table.

    By default the stream's rows are the table's rows.  Otherwise
    ``changed_rows`` works them out, in ``schema``, from a micro-batch and its id.
    """
    table = f"{state_dir}/table"
    schema = schema or stream.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = changed_rows(batch, batch_id) if changed_rows else batch
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = (
        stream.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    current, snapshot_upto, newest = current_versions(spark, state_dir, keys, schema)
    if newest is not None and newest - snapshot_upto >= snapshot_every:
        current.write.mode("overwrite").parquet(f"{state_dir}/snapshots/upto={newest}")
        spark.createDataFrame([(newest,)], "upto long").write.mode("append").parquet(f"{state_dir}/snapshot_log")
        current, _, _ = current_versions(spark, state_dir, keys, schema)
    return current


def current_versions(spark: SparkSession, state_dir: str, keys: Sequence[str],
                     schema: StructType) -> tuple[DataFrame, int, int | None]:
    """Newest row per key: the last committed snapshot plus the batches after it.

    Also returns the snapshot's batch id (-1 without one) and the newest
    batch id present.
    """
    log = read_if_written(spark, f"{state_dir}/snapshot_log")
    upto = -1
    if log is not None:
        upto = log.agg(F.max("upto")).first()[0]
    versioned = StructType([*schema, StructField("batch_id", LongType())])
    versions = read_if_written(spark, f"{state_dir}/table", versioned)
    if versions is None:  # no batch had any rows yet
        versions = spark.createDataFrame([], versioned)
    versions = versions.where(F.col("batch_id") > upto)
    if upto >= 0:
        snap = spark.read.parquet(f"{state_dir}/snapshots/upto={upto}").withColumn(
            "batch_id", F.lit(upto).cast("long")
        )
        versions = snap.unionByName(versions.select(*snap.columns))
    newest = versions.agg(F.max("batch_id")).first()[0]
    values = [c for c in versions.columns if c not in (*keys, "batch_id")]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    current = latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    return current, upto, newest


def append_stream(stream: DataFrame, state_dir: str, name: str) -> str:
    """Run an append-mode stream into a Parquet file sink (exactly once via its commit log)."""
    table = f"{state_dir}/table"
    query = (
        stream.writeStream.queryName(name).outputMode("append").format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
    return table


# Jobs -----------------------------------------------------------------------


def clean_feed(spark: SparkSession, feed_dir: str, state_dir: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Append each distinct message once to the clean feed table; return the table."""
    stream = unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch))
    table = append_stream(stream, state_dir, "updates_dedup")
    return spark.read.parquet(table)


def flight_status(spark: SparkSession, feed_dir: str, state_dir: str, files_per_batch: int | None = FILES_PER_BATCH,
                  snapshot_every: int = 50) -> DataFrame:
    """Upsert the current status of every flight; return the status table."""
    stream = flight_state(unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch)))
    return upsert_by_batch(spark, stream, state_dir, "flight_status_latest", FLIGHT_KEY,
                           snapshot_every).select(*STATUS_COLUMNS)


def late_updates(spark: SparkSession, feed_dir: str, state_dir: str, files_per_batch: int | None = FILES_PER_BATCH,
                 snapshot_every: int = 50) -> DataFrame:
    """Upsert message and lateness counts per (origin, flight date); return the table."""
    stream = late_update_counts(unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch)))
    return upsert_by_batch(spark, stream, state_dir, "late_update_report", ["origin", "flight_date"],
                           snapshot_every)


def _closed_then_open(spark: SparkSession, feed_dir: str, state_dir: str, name: str,
                      aggregate: Callable[[DataFrame], DataFrame], keys: list[str], end_col: str,
                      start_col: str, reach: str, files_per_batch: int | None,
                      edge: str | None = None) -> DataFrame:
    """Windows emitted by an append-mode stream, plus those still open at end of input.

    The stream emits a window once the watermark passes its end, so its
    output only ever holds final windows, and every window it has not
    emitted ends after the last emitted end ``E``.  When the feed has been
    read to its end, those open windows are computed once in batch from the
    messages after ``E - reach`` and added.  Sessions have no fixed length:
    with ``edge`` (the session gap) the look-back doubles until no open
    session starts within ``edge`` of the cut, so none is truncated.
    """
    stream = aggregate(unique_messages(read_feed_stream(spark, feed_dir, files_per_batch=files_per_batch)))
    emitted = spark.read.parquet(append_stream(stream, state_dir, name))
    last_end = emitted.agg(F.max(end_col)).first()[0]
    feed = read_feed(spark, feed_dir)
    if last_end is None:
        return emitted.unionByName(aggregate(unique_messages(feed)))
    end_mark = F.lit(last_end.isoformat(sep=" ")).cast("timestamp_ntz")
    lookback = 1
    while True:
        cutoff = end_mark - F.expr(f"INTERVAL {reach}") * lookback
        still_open = (
            # Replays are identical, so old messages can go before the rest is deduplicated.
            aggregate(unique_messages(feed.where(F.col("event_time") >= cutoff)))
            .where(F.col(end_col) > end_mark)
            .join(emitted.select(*keys), keys, "left_anti")
        )
        if edge is None:
            break
        if still_open.where(F.col(start_col) < cutoff + F.expr(f"INTERVAL {edge}")).isEmpty():
            break
        lookback *= 2
    return emitted.unionByName(still_open)


def live_departure_windows(spark: SparkSession, feed_dir: str, state_dir: str,
                           files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Hourly departures per origin; each window emitted once final."""
    return _closed_then_open(spark, feed_dir, state_dir, "live_departure_delay_windows", departure_windows,
                             ["origin", "window_start"], "window_end", "window_start", "1 hour",
                             files_per_batch)


def cancellation_alerts(spark: SparkSession, feed_dir: str, state_dir: str,
                        files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Alerts for origins with 3+ flights cancelled in a sliding 3-hour window."""
    return _closed_then_open(spark, feed_dir, state_dir, "cancellation_alerts", cancellation_windows,
                             ["origin", "window_start"], "window_end", "window_start", "3 hours",
                             files_per_batch)


def aircraft_sessions(spark: SparkSession, feed_dir: str, state_dir: str,
                      files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Activity sessions of each aircraft, separated by three quiet hours."""
    sessions = _closed_then_open(spark, feed_dir, state_dir, "aircraft_activity_sessions", activity_sessions,
                                 ["tail_num", "session_start"], "session_end", "session_start", "1 day",
                                 files_per_batch, edge="3 hours")
    return sessions_with_flights(sessions, unique_messages(read_feed(spark, feed_dir)))
