"""Analytics with a stated order return their rows in that order."""

from __future__ import annotations

import pytest

from tarmac import jobs


class Desc:
    """Wraps a value so that larger values sort first."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def asc(v):
    # Ascending with NULL first, as Spark sorts.
    return (v is not None, v if v is not None else 0)


def desc(v):
    return (v is None, Desc(v) if v is not None else 0)


ORDERS = {
    "flights_per_aircraft": lambda r: (desc(r["count"]), asc(r.TailNum)),
    "route_carriers": lambda r: (desc(r.Num), asc(r.Description)),
    "taxi_time": lambda r: (asc(r.taxi), asc(r.airport)),
    "taxi_time_summed": lambda r: (asc(r.taxi), asc(r.airport)),
    "cancellation_rate": lambda r: (desc(r.percentage), desc(r.airport)),
    "delay_moving_average": lambda r: asc(r.date),
    "trailing_week_delay_average": lambda r: asc(r.date),
    "flights_per_route": lambda r: (desc(r.flights), asc(r.Origin), asc(r.Dest)),
    "top_routes": lambda r: asc(r.rank),
    "airport_traffic_both_roles": lambda r: (desc(r.movements), asc(r.airport)),
    "diversion_rate_by_origin": lambda r: (desc(r.rate), asc(r.Origin)),
    "carrier_cancellation_rate": lambda r: (desc(r.rate), asc(r.UniqueCarrier)),
    "security_cancellations_ranked": lambda r: (desc(r.cancellations), asc(r.FlightNum), asc(r.Dest)),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
@pytest.mark.parametrize("folder_fixture", ["sample_dir", "odd_dir"])
def test_rows_come_sorted(spark, request, folder_fixture, name):
    rows = getattr(jobs, name)(spark, request.getfixturevalue(folder_fixture)).collect()
    keys = [ORDERS[name](r) for r in rows]
    assert all(not (keys[i + 1] < keys[i]) for i in range(len(keys) - 1)), name


def test_top_routes_ranks_are_dense(spark, sample_dir):
    rows = jobs.top_routes(spark, sample_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
