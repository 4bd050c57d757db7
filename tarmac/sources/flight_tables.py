"""Flight tables written by the library: from CSV lines, deduplicated, enriched, partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.raw_lines import parse_flight_lines, quarantined_lines, valid_flights
from tarmac.sources.tables import write_table


def load_flights_from_lines(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Parse raw CSV lines once and write the typed flights and the quarantine.

    The parse is written once as one table partitioned by ``valid``; the typed
    flight table and the quarantine are views over its two partitions, so
    the lines are read and parsed a single time.  Returns the typed flights.
    """
    parsed = parse_flight_lines(lines)
    stored = write_table(parsed, table_path, partition_by=["valid"])
    return valid_flights(stored)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Quarantined lines (file, line number, text, reason) of a parsed delivery."""
    return quarantined_lines(spark.read.parquet(table_path))


def write_partitioned_flights(flights: DataFrame, path: str) -> DataFrame:
    """Write flights partitioned by ``Year`` and ``Month`` (a NULL month gets its own partition)."""
    return write_table(flights, path, partition_by=["Year", "Month"])
