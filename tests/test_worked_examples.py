"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from skytally.jobs import JOBS
from tests.datasets import boarding_pass, flight, status, ticket, write_sources
from tests.support import collect_tuples

INBOUND_FLIGHT = flight(1, "FL1", "AAA-BBB", "09-10 08:00")
ONWARD_FLIGHT = flight(2, "FL2", "BBB-CCC", "09-10 10:30")
EVENING_FLIGHT = flight(3, "FL3", "BBB-CCC", "09-10 20:00")


@pytest.fixture(scope="module")
def transfer_dir(tmp_path_factory):
    """Write sources with a 29-minute inbound-to-onward connection and a cancelled evening flight."""
    sales = [
        (1, 10, "06-12"),
        (2, 20, "08-12"),
        (3, 40, "09-10 07:00"),
        (4, 80, "09-13"),
    ]
    tables = {
        "flights_raw": [INBOUND_FLIGHT, ONWARD_FLIGHT, EVENING_FLIGHT],
        "flight_statuses": [
            status(
                INBOUND_FLIGHT,
                "Arrived",
                "09-10 11:00",
                left="09-10 08:30",
                landed="09-10 10:01",
            ),
            status(ONWARD_FLIGHT, "Departed", "09-10 11:00", left="09-10 10:30"),
            status(EVENING_FLIGHT, "Cancelled", "09-09"),
        ],
        "ticket_flights": [
            *(
                ticket(ticket_no, INBOUND_FLIGHT, price, received=day)
                for ticket_no, price, day in sales
            ),
            *(
                ticket(ticket_no, ONWARD_FLIGHT, price)
                for ticket_no, price in ((1, 300), (2, 500), (2, -100))
            ),
            ticket(3, EVENING_FLIGHT, 700),
        ],
        "boarding_passes": list(
            map(
                boarding_pass,
                (1, 2, 1),
                (INBOUND_FLIGHT, INBOUND_FLIGHT, ONWARD_FLIGHT),
            )
        ),
    }
    return write_sources(tmp_path_factory.mktemp("transfer"), tables)


def test_booking_curve(spark, transfer_dir):
    curve_df = JOBS["booking_curve"](spark, transfer_dir).where(
        "departure_airport = 'AAA'"
    )
    sales_by_lead_time = {
        row[0]: row[1:]
        for row in collect_tuples(curve_df, "days_before", "revenue", "sold_share")
    }
    early_sales = dict.fromkeys((90, 60, 30), (10, 0.25))
    mid_sales = dict.fromkeys((14, 7, 3, 1), (30, 0.5))
    assert sales_by_lead_time == early_sales | mid_sales | {0: (70, 0.75)}


def test_missed_connections(spark, transfer_dir):
    (hub_row,) = collect_tuples(JOBS["missed_connections"](spark, transfer_dir))
    assert hub_row == ("BBB", 201609, 3, 1, 2, 1, 400)


def test_feed_settling_times(spark, transfer_dir):
    assert sorted(collect_tuples(JOBS["feed_settling_times"](spark, transfer_dir))) == [
        ("boarding_passes", 201609, 3, 0, 0, 0),
        ("flight_statuses", 201609, 3, 0, 0, 0),
        ("ticket_flights", 201609, 8, -40, 3, 3),
    ]


def test_city_pair_markets(spark, tiny_dir):
    markets_df = JOBS["city_pair_markets"](spark, tiny_dir).orderBy("cumulative_share")
    assert collect_tuples(markets_df) == [
        (
            "AAA City",
            "BBB City",
            2,
            8,
            3,
            148_000,
            *map(pytest.approx, (11 / 40, 148 / 258)),
        ),
        (
            "AAA City",
            "CCC City",
            2,
            9,
            2,
            100_000,
            *map(pytest.approx, (11 / 20, 248 / 258)),
        ),
        ("BBB City", "CCC City", 2, 0, 0, 9_000, 0, pytest.approx(257 / 258)),
        ("AAA City", "ZZZ", 1, 0, 0, 1_000, None, 1),
    ]


def test_rolling_window_excludes_flight_after_28_days(spark, tiny_dir):
    daily_kpis_df = JOBS["route_rolling_kpis"](spark, tiny_dir).orderBy("report_date")
    route_df = daily_kpis_df.where(
        "departure_airport = 'AAA' AND arrival_airport = 'BBB'"
    )
    assert collect_tuples(
        route_df, "report_date", "revenue", "passengers", "load_factor"
    )[27:] == [
        (date(2016, 9, 28), 96_000, 7, pytest.approx(0.7)),
        (date(2016, 9, 29), 0, 0, None),
        (date(2016, 9, 30), 0, 0, None),
        (date(2016, 10, 1), 7_000, 1, pytest.approx(0.1)),
    ]
