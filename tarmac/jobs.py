"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``flights``, ``carriers``,
``airports``, ``ontime_csv``, ``flight_updates``).  A job reads the tables it
needs, applies one analytic from :mod:`tarmac.plans` (or a loader or stream
from :mod:`tarmac.sources` / :mod:`tarmac.streaming`) and returns the result
as a lazy DataFrame.  Jobs whose purpose is to write a table write it under
the session's shared work folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import __version__

from tarmac.plans import aircraft as acf
from tarmac.plans import airports as apt
from tarmac.plans import carriers as car
from tarmac.plans import delays as dly
from tarmac.plans import classic as ref
from tarmac.plans import models as mdl
from tarmac.plans import network as net
from tarmac.plans import quality as qly
from tarmac.plans import routes as rte
from tarmac.plans import timetable as ttb
from tarmac import sources
from tarmac.session import source_token, work_path
from tarmac.sources.flight_tables import load_flights_from_lines, write_partitioned_flights
from tarmac.sources.incremental import load_new_files
from tarmac.sources.tables import table_path, write_table
from tarmac.streaming import history as hst
from tarmac.streaming import merge as mrg
from tarmac.streaming import reconcile as rec
from tarmac.streaming import runs
from tarmac.streaming.feed import read_feed
from tarmac.sources.tables import read_table


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def _carriers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carriers")


def _airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


# The classic analytics -------------------------------------------------------

def flights_per_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return ref.flights_per_aircraft(_flights(spark, folder))


def cancellations_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return ref.cancellations_by_reason(_flights(spark, folder))


def max_weather_delay(spark: SparkSession, folder: str) -> DataFrame:
    return ref.max_weather_delay(_flights(spark, folder))


def idle_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return ref.idle_carriers(_flights(spark, folder), _carriers(spark, folder))


def route_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return ref.route_carriers(_flights(spark, folder), _carriers(spark, folder))


def taxi_time(spark: SparkSession, folder: str) -> DataFrame:
    return ref.taxi_time(_flights(spark, folder))


def taxi_time_summed(spark: SparkSession, folder: str) -> DataFrame:
    return ref.taxi_time_summed(_flights(spark, folder))


def median_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ref.median_distance(_flights(spark, folder))


def carrier_delay_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return ref.carrier_delay_percentile(_flights(spark, folder))


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return ref.cancellation_rate(_flights(spark, folder), _airports(spark, folder))


def delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    return ref.delay_regression(_flights(spark, folder))


def delay_regression_drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return ref.delay_regression_drop_missing(_flights(spark, folder))


def delay_regression_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return ref.delay_regression_by_carrier(_flights(spark, folder))


def delay_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return ref.delay_moving_average(_flights(spark, folder))


def trailing_week_delay_average(spark: SparkSession, folder: str) -> DataFrame:
    return ref.trailing_week_delay_average(_flights(spark, folder))


def airport_delay_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return ref.airport_delay_moving_average(_flights(spark, folder))


# Routes ---------------------------------------------------------------------


def flights_per_route(spark: SparkSession, folder: str) -> DataFrame:
    return rte.flights_per_route(_flights(spark, folder))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return rte.top_routes(_flights(spark, folder))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rte.route_summary(_flights(spark, folder))


def route_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return rte.route_year_over_year(_flights(spark, folder))


def contested_routes(spark: SparkSession, folder: str) -> DataFrame:
    return rte.contested_routes(_flights(spark, folder))


def schedule_padding(spark: SparkSession, folder: str) -> DataFrame:
    return rte.schedule_padding(_flights(spark, folder))


# Timetable ------------------------------------------------------------------


def timetable_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    return ttb.timetable_rebuild(_flights(spark, folder))


def cancelled_flight_rebooking(spark: SparkSession, folder: str) -> DataFrame:
    return ttb.cancelled_flight_rebooking(_flights(spark, folder))


def aircraft_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ttb.aircraft_double_bookings(_flights(spark, folder))


def broken_connections(spark: SparkSession, folder: str) -> DataFrame:
    return ttb.broken_connections(_flights(spark, folder))


def predeparture_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    return ttb.predeparture_feed_state(_flights(spark, folder), sources.read_table(spark, folder, "flight_updates"))


# Airports -------------------------------------------------------------------


def airport_traffic_both_roles(spark: SparkSession, folder: str) -> DataFrame:
    return apt.airport_traffic_both_roles(_flights(spark, folder))


def airport_degree(spark: SparkSession, folder: str) -> DataFrame:
    return apt.airport_degree(_flights(spark, folder))


def idle_airports(spark: SparkSession, folder: str) -> DataFrame:
    return apt.idle_airports(_flights(spark, folder), _airports(spark, folder))


def busiest_airport_days(spark: SparkSession, folder: str) -> DataFrame:
    return apt.busiest_airport_days(_flights(spark, folder))


def diversion_rate_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return apt.diversion_rate_by_origin(_flights(spark, folder))


def state_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return apt.state_traffic_summary(_flights(spark, folder), _airports(spark, folder))


def carrier_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return apt.carrier_market_share(_flights(spark, folder))


def taxi_out_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return apt.taxi_out_percentiles(_flights(spark, folder))


def delay_cause_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return apt.delay_cause_share_by_airport(_flights(spark, folder))


def weekly_airport_delay_change(spark: SparkSession, folder: str) -> DataFrame:
    return apt.weekly_airport_delay_change(_flights(spark, folder))


# Carriers -------------------------------------------------------------------


def carrier_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return car.carrier_cancellation_rate(_flights(spark, folder), _carriers(spark, folder))


def distinct_tails_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return car.distinct_tails_by_carrier(_flights(spark, folder))


def approx_distinct_tails(spark: SparkSession, folder: str) -> DataFrame:
    return car.approx_distinct_tails(_flights(spark, folder))


def carrier_on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    return car.carrier_on_time_performance(_flights(spark, folder))


def carrier_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return car.carrier_rank_by_month(_flights(spark, folder))


def delay_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    return car.delay_cause_totals(_flights(spark, folder))


def delay_quantiles_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return car.delay_quantiles_by_carrier(_flights(spark, folder))


def cumulative_flights_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return car.cumulative_flights_by_carrier(_flights(spark, folder))


def tail_carrier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return car.tail_carrier_conflicts(_flights(spark, folder))


# Delays over the calendar and the clock -------------------------------------


def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dly.arrival_delay_histogram(_flights(spark, folder))


def hourly_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dly.hourly_delay_profile(_flights(spark, folder))


def day_of_week_delays(spark: SparkSession, folder: str) -> DataFrame:
    return dly.day_of_week_delays(_flights(spark, folder))


def monthly_cancellations_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return dly.monthly_cancellations_by_code(_flights(spark, folder))


def monthly_weather_delay(spark: SparkSession, folder: str) -> DataFrame:
    return dly.monthly_weather_delay(_flights(spark, folder))


def daily_delay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return dly.daily_delay_anomalies(_flights(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return dly.approx_delay_quantiles(_flights(spark, folder))


def approx_median_distance(spark: SparkSession, folder: str) -> DataFrame:
    return dly.approx_median_distance(_flights(spark, folder))


def security_cancellations_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return dly.security_cancellations_ranked(_flights(spark, folder))


# Aircraft rotations -----------------------------------------------------------


def aircraft_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return acf.aircraft_daily_utilization(_flights(spark, folder))


def aircraft_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return acf.aircraft_turnaround(_flights(spark, folder))


def late_aircraft_chains(spark: SparkSession, folder: str) -> DataFrame:
    return acf.late_aircraft_chains(_flights(spark, folder))


def rotation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Airport sequences that aircraft often fly within one day."""
    return acf.rotation_patterns(_flights(spark, folder))


def delay_sources(spark: SparkSession, folder: str) -> DataFrame:
    return acf.delay_sources(_flights(spark, folder))


def hub_connections(spark: SparkSession, folder: str) -> DataFrame:
    return acf.hub_connections(_flights(spark, folder))


# Quality, loading and written tables --------------------------------------------


def flights_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return qly.flights_quality_report(_flights(spark, folder), _carriers(spark, folder), _airports(spark, folder))


def reference_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return qly.reference_integrity_report(
        _flights(spark, folder), _carriers(spark, folder), _airports(spark, folder)
    )


def _output(spark: SparkSession, name: str, folder: str) -> str:
    """Where a job writes its table for the input ``folder``: under the shared work folder."""
    return work_path(spark, "tables", name, source_token(folder))


def flights_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated flight table and return it read back."""
    return write_table(qly.flights_dedup(_flights(spark, folder)), _output(spark, "flights_dedup", folder))


def enriched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Write flights with carrier and airport names and return them read back."""
    df = qly.enriched_flights(_flights(spark, folder), _carriers(spark, folder), _airports(spark, folder))
    return write_table(df, _output(spark, "enriched_flights", folder))


def flights_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write flights partitioned by year and month and return the table read back."""
    return write_partitioned_flights(_flights(spark, folder), _output(spark, "flights_by_month", folder))


def load_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the carrier dimension as delivered and register it as ``carriers``."""
    return sources.load_carriers(spark, table_path(folder, "carriers"))


def load_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the airport dimension as delivered and register it as ``airports``."""
    return sources.load_airports(spark, table_path(folder, "airports"))


def load_flights_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw CSV deliveries into the typed flight table (plus quarantine)."""
    lines = read_table(spark, folder, "ontime_csv")
    return load_flights_from_lines(spark, lines, _output(spark, "flights_from_csv", folder))


# Route network ----------------------------------------------------------------


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return net.airport_pagerank(_flights(spark, folder))


def route_components(spark: SparkSession, folder: str) -> DataFrame:
    return net.route_components(_flights(spark, folder))


def min_hops_from_origin(spark: SparkSession, folder: str) -> DataFrame:
    return net.min_hops_from_origin(_flights(spark, folder))


# Status feed ------------------------------------------------------------------


def _stream_state(spark: SparkSession, name: str, folder: str) -> str:
    """Checkpoint and output folder of a feed job for the feed in ``folder``.

    Keyed by library version as well: a changed query cannot resume from the
    state of an earlier one.
    """
    return work_path(spark, "streams", name, f"v{__version__}", source_token(folder))


def updates_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the clean feed table, each update_id once."""
    return runs.clean_feed(spark, folder, _stream_state(spark, "updates_dedup", folder))


def flight_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the flight status table (upserts by flight key)."""
    return runs.flight_status(spark, folder, _stream_state(spark, "flight_status_latest", folder))


def flight_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the history of every flight's status, with the period each status was valid."""
    return hst.flight_status_history(spark, folder, _stream_state(spark, "flight_status_history", folder))


def silent_flight_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream alerts for flights that departed and reported nothing final within six hours."""
    return hst.silent_flight_alerts(spark, folder, _stream_state(spark, "silent_flight_alerts", folder))


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into per-origin, per-date lateness counts."""
    return runs.late_updates(spark, folder, _stream_state(spark, "late_update_report", folder))


def live_departure_delay_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hourly departure windows per origin, each emitted once final."""
    return runs.live_departure_windows(spark, folder, _stream_state(spark, "live_departure_delay_windows", folder))


def cancellation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream alerts for origins with many cancellations in three hours."""
    return runs.cancellation_alerts(spark, folder, _stream_state(spark, "cancellation_alerts", folder))


def aircraft_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each aircraft's activity sessions."""
    return runs.aircraft_sessions(spark, folder, _stream_state(spark, "aircraft_activity_sessions", folder))


def apply_updates_to_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's latest flight states into the flight table; write and return it."""
    merged = mrg.apply_updates_to_flights(_flights(spark, folder), read_feed(spark, folder))
    return write_table(merged, _output(spark, "flights_with_updates", folder))


def update_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine (update_id, reason) and the clean feed; return the quarantine."""
    feed = read_feed(spark, folder)
    violations = mrg.feed_violations(feed, _carriers(spark, folder), _airports(spark, folder))
    quarantine = write_table(violations, _output(spark, "feed_quarantine", folder))
    write_table(mrg.clean_messages(feed, quarantine), _output(spark, "feed_clean", folder))
    return quarantine


def feed_record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the feed's current flight status with the flight record, per carrier and month.

    The flights that differ are written with both versions.
    """
    compared = rec.compared_flights(_flights(spark, folder), flight_status_latest(spark, folder)).checkpoint()
    write_table(rec.differing_flights(compared), _output(spark, "feed_record_differences", folder))
    return rec.reconciliation(compared)


def incremental_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered CSV files not loaded before into the typed flight table."""
    lines = read_table(spark, folder, "ontime_csv")
    return load_new_files(spark, lines, _output(spark, "flights_incremental", folder))


# Models -------------------------------------------------------------------------


def arrival_delay_ols(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.arrival_delay_ols(_flights(spark, folder))


def airport_delay_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.airport_delay_clusters(_flights(spark, folder))


def cancellation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.cancellation_classifier(_flights(spark, folder))


def cancellation_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality and calibration of the cancellation model on the latest days."""
    return mdl.cancellation_model_quality(_flights(spark, folder))


def route_delay_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly error of the route delay forecast beside that of the previous week's value."""
    return mdl.route_delay_forecast_accuracy(_flights(spark, folder))


def arrival_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.arrival_delay_forecast(_flights(spark, folder))


# Entry point ----------------------------------------------------------------------


def traffic_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV deliveries, load the dimensions, run and write the classic report."""
    from tarmac.report import traffic_report

    lines = read_table(spark, folder, "ontime_csv")
    return traffic_report(
        spark, lines, table_path(folder, "carriers"), table_path(folder, "airports"),
        _output(spark, "traffic_report", folder),
    )


def flight_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the reporting flight history from the CSV deliveries and the status feed."""
    from tarmac.report import flight_history

    return flight_history(spark, read_table(spark, folder, "ontime_csv"), read_feed(spark, folder),
                          _carriers(spark, folder), _airports(spark, folder), _output(spark, "flight_history", folder))


def airport_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-airport delay profile: by hour, by month, and delay-cause shares."""
    return mdl.airport_delay_profiles(_flights(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's last week forecast from earlier weeks, beside the actual and naive values."""
    return mdl.forecast_backtest(_flights(spark, folder))
