"""Declared schemas of the airline tables.

The flight schema is declared rather than inferred: inference costs a full
pass over the input and turns an all-``NA`` column into a string.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 29 on-time columns in delivery order, with their types.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "int"),
    ("CRSDepTime", "int"),
    ("ArrTime", "int"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "int"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "int"),
    ("ArrDelay", "int"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "int"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "int"),
    ("WeatherDelay", "int"),
    ("NASDelay", "int"),
    ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_INT_COLUMNS: list[str] = [name for name, kind in FLIGHT_FIELDS if kind == "int"]

_TYPES = {"int": IntegerType(), "string": StringType()}

FLIGHT_SCHEMA = StructType([StructField(n, _TYPES[k], True) for n, k in FLIGHT_FIELDS])

# The five delay-cause columns, in delivery order.
CAUSE_COLUMNS: list[str] = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

CARRIER_SCHEMA = StructType(
    [StructField("Code", StringType(), True), StructField("Description", StringType(), True)]
)

AIRPORT_SCHEMA = StructType(
    [
        StructField("iata", StringType(), True),
        StructField("airport", StringType(), True),
        StructField("city", StringType(), True),
        StructField("state", StringType(), True),
        StructField("country", StringType(), True),
        StructField("lat", DoubleType(), True),
        StructField("long", DoubleType(), True),
    ]
)

RAW_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("event_time", TimestampNTZType(), True),
        StructField("carrier", StringType(), True),
        StructField("flight_num", IntegerType(), True),
        StructField("flight_date", DateType(), True),
        StructField("origin", StringType(), True),
        StructField("dest", StringType(), True),
        StructField("tail_num", StringType(), True),
        StructField("status", StringType(), True),
        StructField("dep_delay", IntegerType(), True),
        StructField("arr_delay", IntegerType(), True),
        StructField("taxi_out", IntegerType(), True),
        StructField("taxi_in", IntegerType(), True),
        StructField("cancellation_code", StringType(), True),
        StructField("remarks", StringType(), True),
    ]
)

# A flight in the status feed is identified by these four columns.
FLIGHT_KEY: list[str] = ["carrier", "flight_num", "flight_date", "origin"]

# Statuses a feed message may carry once normalised.
FEED_STATUSES: list[str] = ["SCHEDULED", "DEPARTED", "ARRIVED", "CANCELLED", "DIVERTED"]
