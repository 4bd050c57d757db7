"""The classic analytics on small hand-built inputs with known answers."""

from __future__ import annotations

import pytest

from tarmac.plans import classic as ref
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# Ten flights of one day (2008-05-10), carrier DL, none cancelled:
# FlightNum, TailNum, Origin, Dest, Distance, DepDelay, TaxiIn, TaxiOut, CarrierDelay, WeatherDelay
TEN_FLIGHTS = [
    (1250, "N961DL", "TPA", "CVG", 773, -3, 7, 11, None, None),
    (1251, "N3741S", "PIT", "CVG", 256, 58, 5, 9, 0, 0),
    (1251, "N921DL", "CVG", "TPA", 773, 21, 4, 10, None, None),
    (1252, "N3732J", "CVG", "BWI", 430, -9, 4, 11, None, None),
    (1253, "N961DL", "CVG", "TPA", 773, -3, 5, 11, None, None),
    (1254, "N968DL", "ATL", "PHL", 665, -6, 9, 17, None, None),
    (1256, "N397DA", "MCO", "LGA", 950, -4, 11, 10, None, None),
    (1257, "N973DL", "CVG", "TPA", 773, -4, 4, 9, None, None),
    (1260, "N904DA", "SNA", "SLC", 588, -5, 3, 21, None, None),
    (1263, "N908DA", "SLC", "SNA", 588, -8, 8, 26, None, None),
]


def flights_frame(spark, rows):
    """Full 29-column rows from dicts of the columns a test cares about."""
    base = {c: None for c in FLIGHT_COLUMNS}
    base.update(Year=2008, Month=5, DayofMonth=10, DayOfWeek=6, CRSDepTime=800, Cancelled=0, Diverted=0,
                UniqueCarrier="DL")
    full = [tuple({**base, **r}[c] for c in FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


@pytest.fixture(scope="module")
def ten(spark):
    keys = ["FlightNum", "TailNum", "Origin", "Dest", "Distance", "DepDelay", "TaxiIn", "TaxiOut",
            "CarrierDelay", "WeatherDelay"]
    return flights_frame(spark, [dict(zip(keys, r)) for r in TEN_FLIGHTS])


def test_ten_flights(spark, ten):
    counts = {r.TailNum: r["count"] for r in ref.flights_per_aircraft(ten).collect()}
    assert counts.pop("N961DL") == 2 and set(counts.values()) == {1} and len(counts) == 8
    assert ref.cancellations_by_reason(ten).count() == 0
    assert ref.max_weather_delay(ten).collect()[0][0] is None
    assert ref.route_carriers(ten, spark.createDataFrame([("DL", "Delta")], "Code string, Description string")).count() == 0
    taxi = [(r.airport, round(r.taxi, 6)) for r in ref.taxi_time(ten).collect()]
    assert taxi == [("PIT", 5.0), ("CVG", round(37 / 6, 6)), ("ATL", 9.0), ("TPA", 9.25), ("LGA", 10.0),
                    ("BWI", 11.0), ("MCO", 11.0), ("SLC", 14.5), ("SNA", 14.5), ("PHL", 17.0)]
    summed = [(r.airport, r.taxi) for r in ref.taxi_time_summed(ten).collect()]
    assert summed == [("CVG", 14.25), ("TPA", 17.0), ("SLC", 29.0), ("SNA", 29.0)]
    assert ref.median_distance(ten).first()[0] == 719.0
    assert ref.carrier_delay_percentile(ten).first()[0] == 0.0
    airports = spark.createDataFrame([("CVG", "Cincinnati", "Covington")], "iata string, airport string, city string")
    assert ref.cancellation_rate(ten, airports).count() == 0
    fit = ref.delay_regression(ten).first()
    assert (fit.intercept, fit.slope) == (0.0, 0.0)
    assert [tuple(r) for r in ref.delay_moving_average(ten).collect()] == [("2008-05-10", 3.7)]


def test_moving_average_worked_example(spark):
    days = [((3, 27), [12, -2]), ((3, 28), [3]), ((3, 29), [-5, 12]), ((3, 30), [5]), ((3, 31), [47]),
            ((4, 1), [45, 2]), ((4, 2), [-6]), ((4, 3), [0, 4, -2]), ((4, 4), [2]), ((4, 5), [27])]
    rows = [dict(Month=m, DayofMonth=d, DepDelay=x) for (m, d), xs in days for x in xs]
    got = [(r.date, r.moving_average) for r in ref.delay_moving_average(flights_frame(spark, rows)).collect()]
    want = [("2008-03-27", 119 / 9), ("2008-03-28", 113 / 10), ("2008-03-29", 115 / 13), ("2008-03-30", 117 / 14),
            ("2008-03-31", 144 / 15), ("2008-04-01", 144 / 15), ("2008-04-02", 134 / 13), ("2008-04-03", 131 / 12),
            ("2008-04-04", 124 / 10), ("2008-04-05", 119 / 9)]
    assert [d for d, _ in got] == [d for d, _ in want]
    for (_, g), (_, w) in zip(got, want):
        assert abs(g - w) < 1e-12


def test_moving_average_gaps_and_bad_dates(spark):
    rows = [dict(Month=1, DayofMonth=1, DepDelay=10), dict(Month=1, DayofMonth=6, DepDelay=20),
            dict(Month=1, DayofMonth=12, DepDelay=60), dict(Month=2, DayofMonth=30, DepDelay=1000),
            dict(Month=None, DayofMonth=3, DepDelay=1000)]
    got = [(r.date, r.moving_average) for r in ref.delay_moving_average(flights_frame(spark, rows)).collect()]
    assert got == [("2008-01-01", 15.0), ("2008-01-06", 15.0), ("2008-01-12", 60.0)]


def test_percentiles_interpolate(spark):
    rows = [dict(Distance=d, CarrierDelay=d) for d in (1, 2, 3, 10, None)]
    df = flights_frame(spark, rows)
    assert ref.median_distance(df).first()[0] == 2.5
    assert abs(ref.carrier_delay_percentile(df).first()[0] - 8.95) < 1e-9


def test_regression_missing_means(spark):
    rows = [dict(DepDelay=0), dict(DepDelay=1, WeatherDelay=2), dict(DepDelay=2, WeatherDelay=4), dict(DepDelay=3),
            dict(DepDelay=-4, WeatherDelay=100)]
    df = flights_frame(spark, rows)
    fit = ref.delay_regression(df).first()
    assert abs(fit.intercept - 1.2) < 1e-12 and abs(fit.slope - 0.2) < 1e-12
    drop = ref.delay_regression_drop_missing(df).first()
    assert abs(drop.intercept) < 1e-12 and abs(drop.slope - 2.0) < 1e-12


@pytest.mark.parametrize("rows", [[], [dict(DepDelay=5, WeatherDelay=1)], [dict(DepDelay=1), dict(DepDelay=2)]])
def test_regression_degenerate_inputs(spark, rows):
    fit = ref.delay_regression(flights_frame(spark, rows)).collect()
    assert len(fit) == 1 and fit[0].intercept is None and fit[0].slope is None


def test_null_tails_and_months(spark):
    rows = [dict(TailNum=None), dict(TailNum=None), dict(TailNum="N1"),
            dict(Month=1, WeatherDelay=5), dict(Month=3, WeatherDelay=7), dict(Month=4, WeatherDelay=9),
            dict(Month=None, WeatherDelay=99)]
    df = flights_frame(spark, rows)
    got = {r.TailNum: r["count"] for r in ref.flights_per_aircraft(df).collect()}
    assert got[None] == 0 and got["N1"] == 1
    assert ref.max_weather_delay(df).first()[0] == 7


def test_idle_carriers_and_route(spark):
    flights = flights_frame(spark, [dict(UniqueCarrier="AA", Origin="LAS", Dest="JFK"),
                                    dict(UniqueCarrier="BB", Origin="LAS", Dest="JFK"),
                                    dict(UniqueCarrier=None, Origin="JFK", Dest="LAS"),
                                    dict(UniqueCarrier="AA", Origin="JFK", Dest="LAS")])
    carriers = spark.createDataFrame(
        [("AA", "Same Air"), ("BB", "Same Air"), ("CC", "Idle Air"), (None, "No Code"), ("NA", "Idle Air")],
        "Code string, Description string")
    idle = sorted(r.Description for r in ref.idle_carriers(flights, carriers).collect())
    assert idle == ["Idle Air", "Idle Air", "No Code"]
    assert [tuple(r) for r in ref.route_carriers(flights, carriers).collect()] == [("Same Air", 2)]


def test_cancellation_rate_ties(spark):
    flights = flights_frame(spark, [dict(Origin="AAA", Cancelled=1), dict(Origin="AAA"),
                                    dict(Origin="BBB", Cancelled=1), dict(Origin="BBB"),
                                    dict(Origin="CCC"), dict(Origin="DDD", Cancelled=1)])
    airports = spark.createDataFrame([("AAA", "Alpha", "X"), ("BBB", "Bravo", "Y"), ("CCC", "Charlie", "Z")],
                                     "iata string, airport string, city string")
    got = [tuple(r) for r in ref.cancellation_rate(flights, airports).collect()]
    assert got == [("Bravo", "Y", 0.5), ("Alpha", "X", 0.5)]


def test_taxi_all_null_airport_first(spark):
    flights = flights_frame(spark, [dict(Origin="AAA", Dest="BBB", TaxiIn=None, TaxiOut=4)])
    assert [tuple(r) for r in ref.taxi_time(flights).collect()] == [("AAA", None), ("BBB", 4.0)]
