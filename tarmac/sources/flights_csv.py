"""Flight CSV files read with Spark's CSV reader.

This is the fast path for well-formed deliveries: the declared schema avoids
an inference pass, ``NA`` and unquoted empty fields become NULL, and
``enforceSchema=False`` makes Spark check every file's header against the
declared column names, so a file with two swapped names fails instead of
loading silently into the wrong columns.  Line-level validation and
quarantine of malformed deliveries is :func:`tarmac.sources.parse_flight_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sources.tables import register


def load_flights_csv_files(spark: SparkSession, path: str, view: str | None = "airtraffic",
                           infer_schema: bool = False) -> DataFrame:
    """Read headered flight CSV files at ``path`` and register them as ``view``."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    if infer_schema:
        df = reader.option("inferSchema", True).csv(path)
    else:
        df = reader.option("enforceSchema", False).schema(FLIGHT_SCHEMA).csv(path)
    return register(df, view) if view else df
