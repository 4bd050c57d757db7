"""Loaders: Parquet tables, delivered CSV files and raw CSV lines."""

from tarmac.sources.tables import read_if_written, read_table, register
from tarmac.sources.dimensions import load_airports, load_carriers
from tarmac.sources.flights_csv import load_flights_csv_files
from tarmac.sources.raw_lines import parse_flight_lines

__all__ = [
    "read_if_written",
    "read_table",
    "register",
    "load_airports",
    "load_carriers",
    "load_flights_csv_files",
    "parse_flight_lines",
]
