"""Physical plan shape: single scans, pushed filters, aggregation before windows, no Python."""

from __future__ import annotations

import re

import pytest

from tarmac import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def flight_scans(df) -> int:
    text = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan parquet [^\n]*flights\.parquet", text))


@pytest.mark.parametrize("name", ["taxi_time", "taxi_time_summed", "cancellation_rate", "delay_regression",
                                  "route_summary", "airport_traffic_both_roles", "reference_integrity_report",
                                  "hub_connections", "delay_moving_average"])
def test_single_flight_scan(spark, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    assert flight_scans(df) == 1, name


def test_moving_average_aggregates_before_window(spark, sample_dir):
    text = jobs.delay_moving_average(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    window_at = text.index("Window ")
    assert "HashAggregate" in text[window_at:], "days must be aggregated below the window"


def test_filters_reach_the_scan(spark, sample_dir):
    text = jobs.route_carriers(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Origin), IsNotNull(Dest), EqualTo(Origin,LAS), EqualTo(Dest,JFK)" in text
    text = jobs.max_weather_delay(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Month,1)" in text and "LessThanOrEqual(Month,3)" in text


def test_columns_are_pruned(spark, sample_dir):
    text = jobs.median_distance(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Distance:int>" in text


@pytest.mark.parametrize("name", ["flights_per_aircraft", "taxi_time", "hub_connections", "flights_quality_report",
                                  "enriched_flights", "cancellation_rate", "aircraft_turnaround",
                                  "late_aircraft_chains", "state_traffic_summary"])
def test_no_python_evaluation(spark, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
