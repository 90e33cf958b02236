"""Multi-task inputs: verify correct results, limited shuffling and bounded rows per task."""

import pyarrow.parquet as pq
import pytest

from skytally.jobs import JOBS
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from tests.datasets import (
    DAY,
    utc_time,
    boarding_pass,
    flight,
    status,
    ticket,
    write_sources,
)
from tests.support import assert_same_rows, collect_dicts, rows_moved, run_reference_sql
from tests.test_results import STATEMENTS_BY_JOB

SEGMENT_COUNT = 6_000
MAX_ROWS_PER_TASK = 1_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a ticket and pass for most segments, with duplicates, refunds and missing or late parents."""
    flights = [
        flight(n, f"FL{n % 4}", "AAA-BBB", utc_time("08-03") + 2 * n * DAY)
        for n in range(38)
    ]
    flights.append(
        flight(38, "FL0", "BBB-CCC", flights[-1][2] + DAY / 4, received="10-20")
    )
    unknown_flight = flight(99, "FL9", "AAA-BBB", "09-11")
    tickets, passes = [], []
    for i in range(SEGMENT_COUNT):
        # The last known flight is a connection, on the same ticket as the flight before it.
        segment = (i - (i % 40 == 38), [*flights, unknown_flight][i % 40])
        if i % 101:
            tickets.append(
                ticket(*segment, 10, received="08-01" if i % 200 else "09-02")
            )
        if i % 97 == 0:
            tickets += [ticket(*segment, -10, received="08-02")] * 2
        passes += [boarding_pass(*segment)] * {0: 0, 1: 2}.get(i % 89, 1)
    tables = {
        "aircrafts": [("S10", "Roomy", 5000, 200)],
        "flights_raw": flights,
        "flight_statuses": [
            status(row, "Arrived", row[3], *row[2:4]) for row in flights
        ],
        "ticket_flights": tickets,
        "boarding_passes": passes,
    }
    return write_sources(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def run(spark, settings, busy_dir, tmp_path):
    """Run a job with small tasks, compare it to the reference SQL and return `rows_moved` metrics."""

    def run_and_verify(job, *args, task_rows=MAX_ROWS_PER_TASK, **kwargs):
        settings({TASK_ROWS_SETTING: task_rows, MAX_GROUP_ROWS_SETTING: 1_000})
        settings(
            {
                "spark.sql.shuffle.partitions": 1,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
        with rows_moved(spark, tmp_path) as metrics:
            rows = collect_dicts(JOBS[job](spark, busy_dir, *args, **kwargs))
        assert rows
        assert_same_rows(rows, run_reference_sql(STATEMENTS_BY_JOB[job], busy_dir))
        return metrics

    return run_and_verify


def test_quality_gate_validates_and_enriches_in_one_shuffle(run):
    assert run("quality_gated_load")["shuffled"] < 6 * SEGMENT_COUNT


def test_quality_gate_matches_reference_sql_with_range_partitioning(
    spark, settings, messy_dir
):
    settings({TASK_ROWS_SETTING: 300, MAX_GROUP_ROWS_SETTING: 1_000})
    job = "quality_gated_load"
    assert_same_rows(JOBS[job](spark, messy_dir), run_reference_sql(job, messy_dir))


def test_rollback_does_not_shuffle_retained_tickets(run):
    assert run("load_rollback")["shuffled"] < 5 * SEGMENT_COUNT


def test_origin_destination_flows_bounds_task_size(run):
    assert run("origin_destination_flows")["received"] < 2 * MAX_ROWS_PER_TASK


def test_live_warehouse_bounds_task_size_for_loads_and_repairs(run):
    assert run("stream_live_warehouse", batches=1)["received"] < 3 * MAX_ROWS_PER_TASK


def test_passes_join_parents_as_of_arrival_in_one_shuffle(run):
    assert run("late_ticket_repair")["shuffled"] < 7 * SEGMENT_COUNT


def test_large_pass_batches_do_not_shuffle_stored_tickets(run):
    assert run("stream_boardings_wide", batches=2)["shuffled"] < 5 * SEGMENT_COUNT


def test_stream_flight_metrics_shuffles_once_per_table(run):
    assert run("stream_flight_metrics", batches=1)["shuffled"] < 5 * SEGMENT_COUNT


def test_stream_route_dashboard_shuffles_once_per_table(run):
    assert run("stream_route_dashboard", batches=1)["shuffled"] < 5 * SEGMENT_COUNT


def test_stream_aircraft_rollup_shuffles_once_per_table(run):
    assert run("stream_aircraft_rollup", batches=1)["shuffled"] < 5 * SEGMENT_COUNT


def test_delivery_to_reports_shuffles_once_per_table(run):
    assert run("delivery_to_reports")["shuffled"] < 5 * SEGMENT_COUNT


def test_show_rate_aggregation_bounds_task_size(run):
    assert run("overbooking_limits")["received"] < 3 * MAX_ROWS_PER_TASK


def test_bucket_count_scales_with_row_count(run, tmp_path, warehouse_dir):
    run("colocated_ticket_pass_match", warehouse_dir, task_rows=200)
    buckets = {file.name.split("_")[-1] for file in tmp_path.rglob("buckets/*.parquet")}
    assert SEGMENT_COUNT / len(buckets) < 300


def test_month_partitions_contain_sorted_files_of_bounded_size(
    run, tmp_path, warehouse_dir
):
    run("monthly_wide_layout", warehouse_dir)
    sort_columns = ["flight_no", "departure_date", "ticket_no"]
    files = list(tmp_path.rglob("departure_month=*/*.parquet"))
    assert files
    for file in files:
        rows = [
            tuple(row.values())
            for row in pq.read_table(file, columns=sort_columns).to_pylist()
        ]
        assert rows == sorted(rows) and len(rows) < 2 * MAX_ROWS_PER_TASK
        assert {f"departure_month={day:%Y%m}" for _, day, _ in rows} == {
            file.parent.name
        }


def test_full_refresh_bounds_task_size(run):
    assert run("warehouse_full_refresh")["received"] < 2 * MAX_ROWS_PER_TASK


def test_missed_connections_bounds_task_size(run):
    assert run("missed_connections")["received"] < 3 * MAX_ROWS_PER_TASK


def test_incremental_batch_load_shuffles_once_per_table(run):
    assert run("incremental_batch_load")["shuffled"] < 5 * SEGMENT_COUNT
