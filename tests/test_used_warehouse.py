"""Tests for sequences of refreshes, deliveries, streams and corrections on the same warehouse."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.errors import MissingTableError, ReconciliationError
from skytally.functions.dates import DateWindow
from skytally.jobs import JOBS
from skytally.quality.gate import get_quarantine_table
from skytally.sources.feeds import FEEDS
from skytally.warehouse.layout import Warehouse
from tests.datasets import (
    Landing,
    airport,
    utc_time,
    boarding_pass,
    flight,
    status,
    ticket,
    write_sources,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    crash_before_publish,
    collect_tuples,
)

FIRST_FLIGHT = flight(1, "FL1", "AAA-BBB", "09-10 10:00")
SECOND_FLIGHT = flight(2, "FL2", "BBB-CCC", "09-11 10:00")
HISTORY = {
    "flights_raw": [FIRST_FLIGHT],
    "ticket_flights": [ticket(1, FIRST_FLIGHT, 100)],
}


@pytest.fixture
def landing(tmp_path):
    landing_zone = Landing(tmp_path / "landing area")
    landing_zone.deliver(**HISTORY)
    return landing_zone


@pytest.fixture
def run(spark, landing, warehouse_dir):
    """Return a function that runs a job with the landing folder as source and the warehouse as target."""
    return lambda job_name, **options: JOBS[job_name](
        spark, landing.folder, warehouse_dir, **options
    )


@pytest.fixture
def deliver(spark, tmp_path, warehouse_dir):
    def write_and_load_delivery(delivery_name, **tables):
        source_dir = write_sources(tmp_path / delivery_name, tables)
        return JOBS["load_delivery"](spark, source_dir, warehouse_dir, delivery_name)

    return write_and_load_delivery


def sum_revenue(mart_df):
    return sum(amount for (amount,) in collect_tuples(mart_df, "revenue"))


def assert_layers_match_full_refresh(warehouse, source_dir):
    for table in (warehouse.tickets_wide, warehouse.boardings_wide, warehouse.rollup):
        assert_same_rows(table.read(), run_reference_sql(table.spec.name, source_dir))
    assert_same_rows(
        warehouse.metrics(), run_reference_sql("flight_metrics", source_dir)
    )


def test_delivery_can_be_reloaded_after_refresh_and_survives_restatement(run, deliver):
    monday_tables = {
        "flights_raw": [SECOND_FLIGHT],
        "ticket_flights": [ticket(2, FIRST_FLIGHT, 1000)],
    }
    deliver("monday", **monday_tables)
    run("warehouse_full_refresh")
    mart_df = deliver("monday", **monday_tables)
    assert sum_revenue(mart_df) == 1100
    assert_same_rows(run("month_restatement"), mart_df)


def test_stream_processes_only_new_files_after_full_refresh(landing, run):
    assert sum_revenue(run("stream_flight_metrics")) == 100
    landing.deliver(ticket_flights=[ticket(2, FIRST_FLIGHT, 20)])
    run("warehouse_full_refresh")
    landing.deliver(ticket_flights=[ticket(3, FIRST_FLIGHT, 1000)])
    assert sum_revenue(run("stream_flight_metrics")) == 1120


def test_rollup_includes_late_arriving_tickets(landing, run):
    run("stream_aircraft_rollup")
    landing.deliver(ticket_flights=[ticket(2, FIRST_FLIGHT, 1000, received="07-01")])
    assert sum_revenue(run("stream_aircraft_rollup")) == 1100


def test_new_extract_is_loaded_and_duplicate_is_skipped(spark, tmp_path, warehouse_dir):
    for extract_name, row in (
        ("first", FIRST_FLIGHT),
        ("second", SECOND_FLIGHT),
        ("copy", FIRST_FLIGHT),
    ):
        source_dir = write_sources(tmp_path / extract_name, {"flights_raw": [row]})
        stored_df = JOBS["stream_flights_enriched"](spark, source_dir, warehouse_dir)
    assert sorted(collect_tuples(stored_df, "flight_id")) == [(1,), (2,)]


@pytest.mark.parametrize("first_job", ["stream_flights_enriched", "flights_enriched"])
def test_extract_differing_only_in_leading_bytes_is_loaded(
    spark, tmp_path, warehouse_dir, first_job
):
    def write_extract(flight_id):
        rows = [
            (row_id, *FIRST_FLIGHT[1:]) for row_id in (0, flight_id, *range(3, 3_000))
        ]
        source_dir = write_sources(tmp_path / str(flight_id), {"flights_raw": rows})
        file = Path(source_dir, "flights_raw.parquet")
        pq.write_table(
            pq.read_table(file), file, compression="none", use_dictionary=False
        )
        return source_dir, file.read_bytes()

    (first_dir, first_bytes), (second_dir, second_bytes) = write_extract(
        1
    ), write_extract(2)
    assert (
        len(first_bytes) == len(second_bytes)
        and first_bytes[-(2**16) :] == second_bytes[-(2**16) :]
    )
    JOBS[first_job](spark, first_dir, warehouse_dir)
    assert (
        JOBS["stream_flights_enriched"](
            spark, first_dir, warehouse_dir, batches=1
        ).count()
        == 2_999
    )
    stored_df = JOBS["stream_flights_enriched"](
        spark, second_dir, warehouse_dir, batches=1
    )
    assert sorted(
        collect_tuples(stored_df.where("flight_id IN (1, 2)"), "flight_id")
    ) == [(1,), (2,)]


def test_mart_without_wide_tables_rejects_incremental_loads(run):
    run("flight_metrics")
    with pytest.raises(MissingTableError, match="full refresh"):
        run("stream_flight_metrics")


def test_late_fare_is_backfilled_for_pass_on_unknown_flight(
    spark, run, deliver, warehouse_dir
):
    deliver("monday", boarding_passes=[boarding_pass(1, SECOND_FLIGHT)])
    deliver("tuesday", ticket_flights=[ticket(1, SECOND_FLIGHT, 55)])
    assert run("late_ticket_repair").isEmpty()
    stored_df = Warehouse(spark, warehouse_dir).boardings_wide.read()
    assert collect_tuples(stored_df, "fare_conditions", "amount") == [("Economy", 55)]


def test_reports_use_stored_dimensions_and_delivered_statuses(landing, run, deliver):
    landing.deliver(
        aircraft_changes=[("S10", "Stretched", 5000, 12, utc_time("02-01"))],
        airport_changes=[(*airport("AAA", 10.0, city="Renamed"), utc_time("02-01"))],
    )
    run("dictionary_refresh")
    on_time_status = status(FIRST_FLIGHT, "Departed", "09-11", left="09-10 10:05")
    scan = boarding_pass(1, FIRST_FLIGHT)
    mart_df = deliver(
        "monday", **HISTORY, flight_statuses=[on_time_status], boarding_passes=[scan]
    )
    assert collect_tuples(mart_df.selectExpr("round(ask / rpk)")) == [(12,)]
    report_df = run("served_punctuality", window=DateWindow.of_month(201609))
    assert collect_tuples(report_df, "dep_city", "otp") == [("Renamed", 1.0)]


def test_live_warehouse_repairs_child_records_across_restarts(
    spark, landing, run, warehouse_dir
):
    scans = [
        boarding_pass(1, FIRST_FLIGHT),
        boarding_pass(2, FIRST_FLIGHT),
        boarding_pass(1, SECOND_FLIGHT),
    ]
    landing.deliver(
        boarding_passes=scans, ticket_flights=[ticket(1, SECOND_FLIGHT, 70)]
    )
    run("warehouse_full_refresh")
    superseding_flight = flight(1, "FL1", "AAA-CCC", "10-05 10:00", received="02-01")
    landing.deliver(
        flights_raw=[SECOND_FLIGHT, superseding_flight],
        ticket_flights=[
            ticket(2, FIRST_FLIGHT, 30),
            ticket(1, FIRST_FLIGHT, 5, "Comfort", received="01-01"),
        ],
    )
    with crash_before_publish("flight_metrics", skip=1):
        run("stream_live_warehouse", batches=1)
    totals_df = run("stream_live_warehouse", batches=1)
    assert_same_rows(totals_df, run_reference_sql("layer_months", landing.folder))
    assert_layers_match_full_refresh(Warehouse(spark, warehouse_dir), landing.folder)


def test_live_warehouse_keeps_running_through_full_refresh(
    spark, landing, run, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)

    def is_current_status(status_name):
        return collect_tuples(warehouse.current_statuses(), "status") == [
            (status_name,)
        ]

    def deliver_and_await_status(status_name, updated_at):
        landing.deliver(flight_statuses=[status(FIRST_FLIGHT, status_name, updated_at)])
        deadline = time.monotonic() + 180
        while not is_current_status(status_name) or len(spark.streams.active) < len(
            FEEDS
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.5)
        for query in spark.streams.active:
            query.processAllAvailable()

    run("warehouse_full_refresh")
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(run, "stream_live_warehouse", every_seconds=1)
        try:
            deliver_and_await_status("Scheduled", "08-01")
            run("warehouse_full_refresh")
            deliver_and_await_status("Cancelled", "08-02")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        job_future.result(), run_reference_sql("layer_months", landing.folder)
    )


def test_interrupted_rollback_resumes_and_applies_once(
    spark, landing, run, tmp_path, warehouse_dir
):
    scans = [boarding_pass(ticket_no, FIRST_FLIGHT) for ticket_no in (1, 2, 3)]
    fee = ticket(3, FIRST_FLIGHT, 5, received="09-08")
    bad_rows = [
        ticket(2, FIRST_FLIGHT, 70, received="09-01"),
        ticket(3, FIRST_FLIGHT, 30, received="09-07 23:59:59"),
    ]
    landing.deliver(ticket_flights=[*bad_rows, fee], boarding_passes=scans)
    run("warehouse_full_refresh")
    for table_name in ("tickets_wide", "flight_metrics"):
        with crash_before_publish(table_name):
            run("load_rollback")
    changes = collect_tuples(
        run("load_rollback"), "departure_date", "revenue_change", "boarded_change"
    )
    assert sorted(changes) == [(date(1970, 1, 1), 0, 1), (date(2016, 9, 10), -100, -1)]
    assert run("load_rollback").isEmpty()

    remaining_sources = {
        "ticket_flights": [*HISTORY["ticket_flights"], fee],
        "boarding_passes": scans,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    assert (
        sorted(collect_tuples(warehouse.raw_tickets.read()))
        == remaining_sources["ticket_flights"]
    )
    assert_layers_match_full_refresh(
        warehouse, write_sources(tmp_path / "left", HISTORY | remaining_sources)
    )


def test_quality_gate_publishes_only_reconciled_data(
    spark, landing, run, warehouse_dir, monkeypatch
):
    rejected = [
        (*ticket(1, FIRST_FLIGHT, 100), "repeat"),
        (*ticket(2, SECOND_FLIGHT, 9), "no_parent"),
    ]
    landing.deliver(ticket_flights=[row[:-1] for row in rejected])
    warehouse = Warehouse(spark, warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr("skytally.quality.gate.fold", lambda df: df.union(df))
        run("quality_gated_load")
    assert not warehouse.tables()
    run("quality_gated_load")
    assert sum_revenue(warehouse.metrics()) == 100
    assert (
        sorted(
            collect_tuples(
                get_quarantine_table(warehouse, "ticket_flights").read().drop("feed")
            )
        )
        == rejected
    )


def test_colocated_match_rerun_writes_no_new_files(run, warehouse_dir):
    first_rows = collect_tuples(run("colocated_ticket_pass_match"))
    files = set(Path(warehouse_dir).rglob("*"))
    assert collect_tuples(run("colocated_ticket_pass_match")) == first_rows
    assert set(Path(warehouse_dir).rglob("*")) == files
