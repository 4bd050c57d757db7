"""Loaders: NULL tokens, header checks, dimension codes and registered names."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_COLUMNS
from tarmac.sources import load_airports, load_carriers, load_flights_csv_files
from tarmac.sources.tables import write_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def _row(**values):
    base = {c: "NA" for c in FLIGHT_COLUMNS}
    base.update(Year="2019", Month="1", DayofMonth="2", DayOfWeek="3", FlightNum="7", Cancelled="0", Diverted="0")
    base.update(values)
    return ",".join(base[c] for c in FLIGHT_COLUMNS)


def test_flight_csv_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    body = "\n".join([",".join(FLIGHT_COLUMNS), _row(TailNum="", Origin='""', Dest="NA", UniqueCarrier="AA")])
    _write(folder, "a.csv", body + "\n")
    row = load_flights_csv_files(spark, folder).first()
    assert row.TailNum is None and row.Origin == "" and row.Dest is None and row.UniqueCarrier == "AA"
    assert spark.catalog.tableExists("airtraffic")


def test_flight_csv_swapped_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(FLIGHT_COLUMNS).replace("TaxiIn,TaxiOut", "TaxiOut,TaxiIn")
    _write(folder, "a.csv", header + "\n" + _row() + "\n")
    with pytest.raises(Exception):
        load_flights_csv_files(spark, folder).collect()


def test_carrier_code_na_is_text(spark):
    folder = tempfile.mkdtemp(prefix="dim-")
    path = _write(folder, "carriers.csv", 'Code,Description\nNA,North Air\n,No Code\nAA,"Air, Inc."\n')
    rows = {r.Description: r.Code for r in load_carriers(spark, path).collect()}
    assert rows["North Air"] == "NA" and rows["Air, Inc."] == "AA"
    assert rows["No Code"] in (None, "")
    assert spark.catalog.tableExists("carriers")


def test_airports_pass_extra_columns(spark, sample_dir):
    df = load_airports(spark, os.path.join(sample_dir, "airports.parquet"))
    assert df.columns == ["iata", "airport", "city", "state", "country", "lat", "long"]
    assert spark.catalog.tableExists("airports")
    assert df.count() == spark.read.parquet(os.path.join(sample_dir, "airports.parquet")).count()


def test_sql_over_registered_views(spark, sample_dir):
    # The loaders name their relations so analysts can query them with SQL.
    load_carriers(spark, os.path.join(sample_dir, "carriers.parquet"))
    load_airports(spark, os.path.join(sample_dir, "airports.parquet"))
    spark.read.parquet(os.path.join(sample_dir, "flights.parquet")).createOrReplaceTempView("airtraffic")
    got = spark.sql(
        "SELECT c.Description, count(*) AS n FROM airTraffic f JOIN carriers c ON f.UniqueCarrier = c.Code "
        "JOIN airports a ON a.iata = f.origin GROUP BY c.Description"
    ).collect()
    assert got and all(r.n > 0 for r in got)


def test_codes_and_quotes_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    carriers = _write(folder, "carriers.csv", "Code,Description,Fleet\n007,Spy Air,012\n")
    assert tuple(load_carriers(spark, carriers).first()) == ("007", "Spy Air", "012")
    airports = _write(folder, "airports.csv", "iata,airport,city,lat\n012,Field,Town,1.50\n")
    assert tuple(load_airports(spark, airports).first()) == ("012", "Field", "Town", 1.5)
    flights = tempfile.mkdtemp(prefix="csv-")
    _write(flights, "a.csv", ",".join(FLIGHT_COLUMNS) + "\n" + _row(TailNum='"a""b"') + "\n")
    assert load_flights_csv_files(spark, flights).first().TailNum == 'a"b'


def test_partitioned_write_of_odd_tables(spark, sample_dir, tmp_path):
    flights = spark.read.parquet(os.path.join(sample_dir, "flights.parquet"))
    for name, rows in {"none": flights.limit(0), "no month": flights.withColumn("Month", F.lit(None).cast("int"))}.items():
        back = write_table(rows, str(tmp_path / name), ["Year", "Month"])
        assert back.dtypes == flights.dtypes and back.count() == rows.count()
    write_table(flights.repartition(8), str(tmp_path / "all"), ["Year", "Month"])
    months = flights.select("Year", "Month").distinct().count()
    assert len(list((tmp_path / "all").rglob("*.parquet"))) == months
