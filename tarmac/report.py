"""The traffic report: load the deliveries, run the classic analytics, write each result.

This is the batch entry point a scheduler would call: it parses the raw CSV
flight deliveries into the typed flight table, loads and registers the
carrier and airport dimensions, registers the flights as ``airtraffic``,
runs the eleven classic analytics (plus the summed taxi-time variant) and
writes each result as a Parquet table under ``out_dir``.  It returns one row
per written result with its row count and location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.plans import classic as ref
from tarmac.plans.quality import enriched_flights, flights_dedup
from tarmac.sources import load_airports, load_carriers, register
from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources.flight_tables import load_flights_from_lines, write_partitioned_flights
from tarmac.sources.tables import write_table
from tarmac.streaming.merge import apply_updates_to_flights

REPORT_SCHEMA = StructType(
    [StructField("analytic", StringType()), StructField("rows", LongType()), StructField("path", StringType())]
)


def report_analytics(flights: DataFrame, carriers: DataFrame,
                     airports: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The report's analytics, by output name, as deferred DataFrame builders."""
    return {
        "flights_per_aircraft": lambda: ref.flights_per_aircraft(flights),
        "cancellations_by_reason": lambda: ref.cancellations_by_reason(flights),
        "max_weather_delay": lambda: ref.max_weather_delay(flights),
        "idle_carriers": lambda: ref.idle_carriers(flights, carriers),
        "route_carriers": lambda: ref.route_carriers(flights, carriers),
        "taxi_time": lambda: ref.taxi_time(flights),
        "taxi_time_summed": lambda: ref.taxi_time_summed(flights),
        "median_distance": lambda: ref.median_distance(flights),
        "carrier_delay_percentile": lambda: ref.carrier_delay_percentile(flights),
        "cancellation_rate": lambda: ref.cancellation_rate(flights, airports),
        "delay_regression": lambda: ref.delay_regression(flights),
        "delay_moving_average": lambda: ref.delay_moving_average(flights),
    }


def traffic_report(spark: SparkSession, lines: DataFrame, carriers_path: str, airports_path: str,
                   out_dir: str) -> DataFrame:
    """Run the report over raw CSV ``lines`` and the two dimension deliveries."""
    out = out_dir.rstrip("/")
    flights = register(load_flights_from_lines(spark, lines, f"{out}/flights_parsed"), "airtraffic")
    carriers = load_carriers(spark, carriers_path)
    airports = load_airports(spark, airports_path)
    summary = []
    for name, build in report_analytics(flights, carriers, airports).items():
        path = f"{out}/{name}"
        written = write_table(build(), path)
        summary.append((name, written.count(), path))
    return spark.createDataFrame(summary, REPORT_SCHEMA)


def flight_history(spark: SparkSession, lines: DataFrame, feed: DataFrame, carriers: DataFrame,
                   airports: DataFrame, out_dir: str) -> DataFrame:
    """Build the reporting history from all deliveries and the status feed; return it read back.

    Raw CSV ``lines`` are parsed (bad lines are quarantined beside the parse),
    the feed's latest flight states are merged in, repeated rows count once, and
    carrier and airport names are added.  The history is written by year and
    month.  Files delivered again and replayed messages change nothing, and as
    every step overwrites its own output, neither does a second run.
    """
    out = out_dir.rstrip("/")
    delivered = load_flights_from_lines(spark, lines, f"{out}/parsed").select(*FLIGHT_COLUMNS)
    merged = flights_dedup(apply_updates_to_flights(delivered, feed))
    return write_partitioned_flights(enriched_flights(merged, carriers, airports), f"{out}/history")
