"""Carrier and airport dimensions.

Dimensions are loaded as delivered: no text is read as NULL (the carrier code
``NA`` is a real code), repeated rows and codes stay, and extra columns pass
through.  Both are registered by name so SQL users can join against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.schema import AIRPORT_SCHEMA, CARRIER_SCHEMA
from tarmac.sources.tables import register


def _read_delivery(spark: SparkSession, path: str, known: StructType) -> DataFrame:
    """A delivery with its ``known`` columns typed as declared; other CSV columns are text."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        # No nullValue option: the text NA stays a string.  No inference: the code 007 is no number.
        df = spark.read.option("header", True).option("escape", '"').csv(path)
    types = {field.name: field.dataType for field in known}
    return df.select(*[df[c].cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])


def load_carriers(spark: SparkSession, path: str, view: str = "carriers") -> DataFrame:
    """Load the carrier dimension (``Code``, ``Description``, ...) and register it."""
    df = _read_delivery(spark, path, CARRIER_SCHEMA)
    missing = {"Code", "Description"} - set(df.columns)
    if missing:
        raise ValueError(f"carrier delivery lacks columns {sorted(missing)}")
    return register(df, view)


def load_airports(spark: SparkSession, path: str, view: str = "airports") -> DataFrame:
    """Load the airport dimension (``iata``, ``airport``, ``city``, ...) and register it."""
    df = _read_delivery(spark, path, AIRPORT_SCHEMA)
    missing = {"iata", "airport", "city"} - set(df.columns)
    if missing:
        raise ValueError(f"airport delivery lacks columns {sorted(missing)}")
    return register(df, view)
