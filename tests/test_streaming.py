"""Tests for streaming jobs across crashes, restarts and late-arriving files."""

import os
from pathlib import Path

import pytest

from skytally.jobs import JOBS
from skytally.streaming.boarding import BOARDING_SESSIONS
from skytally.warehouse.layout import Warehouse
from tests.datasets import Landing, utc_time, boarding_pass, flight, status, ticket
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    crash_after_publish,
    crash_before_publish,
    collect_tuples,
)

JULY_FLIGHT = flight(1, "FL1", "AAA-BBB", "07-01 10:00")
SEPTEMBER_FLIGHT = flight(2, "FL2", "BBB-CCC", "09-10 10:00", aircraft="S02")


@pytest.fixture
def landing(tmp_path):
    landing_zone = Landing(tmp_path / "landing")
    landing_zone.deliver(flights_raw=[JULY_FLIGHT, SEPTEMBER_FLIGHT])
    return landing_zone


@pytest.fixture
def run(spark, landing, warehouse_dir):
    """Return a function that runs a job on all available landing files in a single batch."""
    return lambda job_name: JOBS[job_name](
        spark, landing.folder, warehouse_dir, batches=1
    )


def test_multi_batch_stream_resumes_after_crash(spark, tiny_dir, warehouse_dir):
    with crash_before_publish("flights_enriched", skip=1):
        JOBS["stream_flights_enriched"](spark, tiny_dir, warehouse_dir)
    flights_table = Warehouse(spark, warehouse_dir).flights
    assert flights_table.read().count() == 3
    stored_df = JOBS["stream_flights_enriched"](spark, tiny_dir, warehouse_dir)
    assert_same_rows(stored_df, run_reference_sql("flights_enriched", tiny_dir))
    assert flights_table.version() == 3


def test_mart_and_rollup_recover_from_crashes_between_writes(
    spark, landing, run, warehouse_dir
):
    sales = [
        ticket(1, JULY_FLIGHT, 100),
        ticket(2, SEPTEMBER_FLIGHT, 70, received="09-02"),
    ]
    landing.deliver(
        ticket_flights=sales, boarding_passes=[boarding_pass(1, JULY_FLIGHT)]
    )
    with crash_before_publish("flight_metrics", skip=1):
        run("stream_aircraft_rollup")
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.tickets_wide.read().count() == 2
    assert sorted(collect_tuples(warehouse.metrics(), "revenue")) == [(0,), (100,)]

    with crash_before_publish("aircraft_daily_rollup"):
        run("stream_aircraft_rollup")
    assert_same_rows(
        run("stream_aircraft_rollup"),
        run_reference_sql("aircraft_daily_rollup", landing.folder),
    )
    assert_same_rows(
        warehouse.metrics(), run_reference_sql("flight_metrics", landing.folder)
    )


def test_fully_refunded_route_is_removed_from_dashboard(landing, run):
    landing.deliver(
        ticket_flights=[ticket(1, JULY_FLIGHT, 100), ticket(2, SEPTEMBER_FLIGHT, 70)]
    )
    assert run("stream_route_dashboard").count() == 2
    landing.deliver(ticket_flights=[ticket(1, JULY_FLIGHT, -100, received="12-01")])
    dashboard_df = run("stream_route_dashboard")
    assert collect_tuples(dashboard_df, "departure_month", "route") == [
        (201609, "BBB - CCC")
    ]


def test_dimension_change_applies_only_to_later_batches(landing, run):
    run("stream_flights_changing_dictionaries")
    landing.deliver(
        aircraft_changes=[("S10", "Stretched", 5000, 12, utc_time("02-01"))],
        flights_raw=[flight(3, "FL1", "AAA-BBB", "07-02 10:00")],
    )
    stored_df = run("stream_flights_changing_dictionaries")
    seats_df = stored_df.selectExpr("flight_id", "round(ask / distance_km)")
    assert dict(collect_tuples(seats_df)) == {1: 10, 2: 2, 3: 12}


def test_upsert_ignores_stale_status_in_later_batch(landing, run):
    landing.deliver(
        flight_statuses=[
            status(JULY_FLIGHT, "Departed", "07-01 11:00", left="07-01 10:30")
        ]
    )
    run("stream_status_upsert")
    landing.deliver(
        flight_statuses=[status(JULY_FLIGHT, "Cancelled", "06-30", received="07-05")]
    )
    assert collect_tuples(run("stream_status_upsert"), "status") == [("Departed",)]
    landing.deliver(flight_statuses=[status(JULY_FLIGHT, "Cancelled", "07-01 12:00")])
    latest_df = run("stream_status_upsert")
    assert collect_tuples(latest_df, "status", "actual_departure") == [
        ("Cancelled", None)
    ]


def test_file_with_old_modification_time_is_not_skipped(landing, run):
    landing.deliver(flight_statuses=[status(SEPTEMBER_FLIGHT, "Scheduled", "08-10")])
    run("stream_status_upsert")
    landing.deliver(flight_statuses=[status(JULY_FLIGHT, "Cancelled", "06-30")])
    os.utime(
        max(Path(landing.folder, "flight_statuses.parquet").iterdir()), (10**9, 10**9)
    )
    assert run("stream_status_upsert").count() == 2


def test_punctuality_retracts_cancellation_and_counts_late_flight_record(landing, run):
    late_flight_record = flight(3, "FL3", "AAA-CCC", "07-01 12:00")
    landing.deliver(flight_statuses=[status(JULY_FLIGHT, "Cancelled", "06-30")])
    assert run("stream_airport_punctuality").where("cancelled_flights = 1").count() == 1
    landing.deliver(
        flight_statuses=[
            status(JULY_FLIGHT, "Departed", "07-02", left="07-01 10:16"),
            status(late_flight_record, "Departed", "07-02", left="07-01 12:15"),
        ]
    )
    with crash_before_publish("airport_punctuality"):
        run("stream_airport_punctuality")
    landing.deliver(flights_raw=[late_flight_record])
    punctuality_df = run("stream_airport_punctuality")
    assert_same_rows(
        punctuality_df, run_reference_sql("airport_punctuality", landing.folder)
    )
    assert collect_tuples(punctuality_df.where("departure_airport = 'AAA'"))[0][2:] == (
        2,
        1,
        1,
        0,
        0.5,
    )


def test_sales_are_deduplicated_across_restarts(landing, run):
    landing.deliver(ticket_flights=[ticket(1, JULY_FLIGHT, 100)] * 3)
    run("stream_ticket_dedup")
    landing.deliver(
        ticket_flights=[
            ticket(1, JULY_FLIGHT, 100, received="12-31"),
            ticket(1, JULY_FLIGHT, -100),
        ]
    )
    with crash_before_publish("distinct_sales"):
        run("stream_ticket_dedup")
    assert sorted(collect_tuples(run("stream_ticket_dedup"), "amount")) == [
        (-100,),
        (100,),
    ]


def test_stateful_batch_replayed_after_publish_is_counted_once(landing, run):
    landing.deliver(ticket_flights=[ticket(1, JULY_FLIGHT, 100, received="06-10")])
    with crash_after_publish("sales_windows"):
        run("stream_sales_windows")
    landing.deliver(ticket_flights=[ticket(2, JULY_FLIGHT, 50, received="06-08")])
    assert_same_rows(
        run("stream_sales_windows"), run_reference_sql("sales_windows", landing.folder)
    )


def test_unmatched_pass_is_corrected_when_ticket_arrives(landing, run):
    landing.deliver(boarding_passes=[boarding_pass(1, JULY_FLIGHT)])
    assert collect_tuples(run("stream_ticket_pass_match"), "outcome") == [
        ("no_ticket",)
    ]
    landing.deliver(ticket_flights=[ticket(1, JULY_FLIGHT, 100)])
    assert collect_tuples(run("stream_ticket_pass_match"), "outcome") == [("boarded",)]


def test_late_scan_merges_two_sessions(spark, landing, run, warehouse_dir):
    scans = [
        boarding_pass(1, JULY_FLIGHT, "07-01 09:00"),
        boarding_pass(2, JULY_FLIGHT, "07-01 09:20"),
    ]
    landing.deliver(boarding_passes=scans)
    assert run("stream_boarding_sessions").count() == 2
    landing.deliver(boarding_passes=[boarding_pass(1, JULY_FLIGHT, "07-01 09:10")])
    expected_sessions = [(1, utc_time("07-01 09:00"), utc_time("07-01 09:20"), 3, 2)]
    assert collect_tuples(run("stream_boarding_sessions")) == expected_sessions

    warehouse = Warehouse(spark, warehouse_dir)
    BOARDING_SESSIONS.compact(warehouse, max_loads=1)
    assert BOARDING_SESSIONS.table(warehouse).read().count() == 1
    assert collect_tuples(BOARDING_SESSIONS.current(warehouse)) == expected_sessions


def test_oversale_is_evaluated_when_flight_record_arrives_after_tickets(landing, run):
    late_flight_record = flight(3, "FL3", "AAA-CCC", "07-01 12:00", aircraft="S02")
    landing.deliver(
        ticket_flights=[
            ticket(ticket_no, late_flight_record, 10) for ticket_no in range(3)
        ]
    )
    assert run("stream_oversale_alerts").isEmpty()
    landing.deliver(flights_raw=[late_flight_record])
    assert collect_tuples(run("stream_oversale_alerts")) == [
        (3, 2, 3, utc_time("08-01"))
    ]
    landing.deliver(
        flights_raw=[flight(3, "FL3", "AAA-CCC", "07-01 12:00", received="01-01")]
    )
    assert run("stream_oversale_alerts").isEmpty()


def test_alert_is_emitted_on_oversale_and_updated_without_duplicates(landing, run):
    sales = [
        ticket(ticket_no, SEPTEMBER_FLIGHT, 10, received=f"08-0{ticket_no}")
        for ticket_no in (2, 3, 3, 4, 1)
    ]
    landing.deliver(ticket_flights=sales[:3])
    assert run("stream_oversale_alerts").isEmpty()
    landing.deliver(ticket_flights=sales[3:4])
    assert collect_tuples(run("stream_oversale_alerts")) == [
        (2, 2, 3, utc_time("08-04"))
    ]
    landing.deliver(ticket_flights=sales[4:])
    assert collect_tuples(run("stream_oversale_alerts")) == [
        (2, 2, 4, utc_time("08-03"))
    ]
