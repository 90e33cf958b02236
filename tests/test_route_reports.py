"""Compare the route reports to manually calculated values."""

from datetime import date

import pytest

from skytally.defaults import REPORT_WINDOW
from skytally.functions.dates import DateWindow
from skytally.functions.kpis import KpiTargets
from skytally.reports.routes import (
    route_cancellations,
    route_performance,
    route_punctuality,
    route_scorecard,
)
from tests.datasets import DAY, status, tiny_airline, write_sources
from tests.support import collect_tuples


def test_performance_sorts_largest_shortfall_first(spark, tiny_dir):
    assert collect_tuples(route_performance(spark, tiny_dir).drop("arr_city")) == [
        ("CCC - AAA", "CCC City", 20038, 2, 10000, 2.5, 0.2, 0.5, "Poor"),
        ("BBB - CCC", "BBB City", 10019, 0, 9000, None, 0.0, 0.9, "Demand Issue"),
        ("AAA - CCC", "AAA City", 20038, 9, 90000, 4.99, 0.9, 4.49, "Pricing Issue"),
        ("BBB - AAA", "BBB City", 10019, 3, 45000, 14.97, 0.3, 4.49, "Demand Issue"),
        ("ZZZ - AAA", "", 0, 0, 1000, None, None, None, "Poor"),
        ("AAA - BBB", "AAA City", 10019, 7, 96000, 13.69, 0.7, 9.58, "Healthy"),
    ]


def test_performance_accepts_custom_window_and_targets(spark, tiny_dir):
    low_targets = KpiTargets(min_yield=5, min_load=0.1, target_rask=0.5)
    october_df = route_performance(
        spark, tiny_dir, DateWindow.of_month(201610), low_targets
    )
    actual = collect_tuples(october_df, "route", "total_revenue", "performance")
    assert actual == [("AAA - BBB", 7000, "Healthy")]


def test_window_covering_epoch_includes_revenue_without_matching_flight(
    spark, tiny_dir
):
    report_df = route_performance(
        spark, tiny_dir, DateWindow(date(1970, 1, 1), date(2000, 1, 1))
    )
    assert collect_tuples(report_df, "route", "total_revenue", "total_passengers") == [
        (" - ", 500, 1)
    ]


def test_punctuality_sorts_least_punctual_first(spark, tiny_dir):
    report_df = route_punctuality(spark, tiny_dir, REPORT_WINDOW)
    assert collect_tuples(report_df.drop("dep_city", "arr_city")) == [
        ("BBB - AAA", 1, 0.0, 16.0, 0),
        ("BBB - CCC", 1, 0.0, None, 1),
        ("CCC - AAA", 1, 0.0, None, 0),
        ("CCC - BBB", 1, 0.0, None, 0),
        ("ZZZ - AAA", 1, 0.0, None, 0),
        ("AAA - BBB", 1, 1.0, 15.0, 0),
        ("AAA - CCC", 1, 1.0, None, 0),
    ]


def test_cancellations(spark, tiny_dir):
    report_df = route_cancellations(spark, tiny_dir).drop("dep_city", "arr_city")
    assert collect_tuples(report_df) == [("BBB - AAA", 1, 0.0, None, 1)]


def test_scorecard_counts_flight_rescheduled_past_midnight_once(spark, tmp_path):
    tables = tiny_airline()
    flight_id, flight_no, departure = tables["flights_raw"][0][:3]
    rescheduled_status = status(
        (flight_id, flight_no, departure + DAY),
        "Departed",
        "09-03",
        left=departure + DAY,
    )
    tables["flight_statuses"].append(rescheduled_status)
    route_df = route_scorecard(spark, write_sources(tmp_path, tables)).where(
        "route = 'AAA - BBB'"
    )
    actual = collect_tuples(
        route_df, "total_revenue", "load_factor", "total_flights", "otp", "avg_delay"
    )
    assert actual == [(96000, pytest.approx(0.7), 1, 0.0, 1440.0)]
