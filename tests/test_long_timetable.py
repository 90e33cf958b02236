"""Flight and status tables that span many tasks: verify correct results and bounded task size."""

import pytest

from skytally.jobs import JOBS
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from skytally.plans.wide import widen_tickets
from skytally.sources.feeds import Sources
from tests.datasets import (
    MINUTE,
    utc_time,
    boarding_pass,
    flight,
    status,
    ticket,
    write_sources,
)
from tests.support import assert_same_rows, collect_dicts, rows_moved, run_reference_sql
from tests.test_results import STATEMENTS_BY_JOB

MAX_ROWS_PER_TASK = 500
ROUTES = ("AAA-BBB", "BBB-CCC")
FLIGHTS = [
    flight(n, "FL", ROUTES[n % 2], utc_time("09-01") + n % 2 * 150 * MINUTE)
    for n in range(4_000)
]
TICKET_SEGMENTS = [(row[0] // 2, row) for row in FLIGHTS]


@pytest.fixture(scope="module")
def timetable_dir(tmp_path_factory):
    """Write pairs of connecting flights, each with one passenger."""
    tables = {
        "flights_raw": FLIGHTS,
        "flight_statuses": [
            status(row, "Arrived", row[3], *row[2:4]) for row in FLIGHTS
        ],
        "ticket_flights": [ticket(*segment, 10) for segment in TICKET_SEGMENTS],
        "boarding_passes": [boarding_pass(*segment) for segment in TICKET_SEGMENTS],
    }
    return write_sources(tmp_path_factory.mktemp("timetable"), tables)


@pytest.fixture(autouse=True)
def small_tasks(settings):
    settings({TASK_ROWS_SETTING: MAX_ROWS_PER_TASK, MAX_GROUP_ROWS_SETTING: 200})
    settings(
        {"spark.sql.shuffle.partitions": 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture
def run(spark, timetable_dir, tmp_path):
    """Run a job, compare it to the reference SQL and return `rows_moved` metrics."""

    def run_and_verify(job, source_dir=timetable_dir, **kwargs):
        with rows_moved(spark, tmp_path) as metrics:
            rows = collect_dicts(JOBS[job](spark, source_dir, **kwargs))
        assert rows
        assert_same_rows(rows, run_reference_sql(STATEMENTS_BY_JOB[job], source_dir))
        return metrics

    return run_and_verify


def test_tickets_join_flights_in_one_shuffle(spark, timetable_dir, tmp_path):
    sources = Sources(spark, timetable_dir)
    wide_df = widen_tickets(sources.tickets, sources.flights)
    with rows_moved(spark, tmp_path) as metrics:
        assert len(collect_dicts(wide_df)) == len(TICKET_SEGMENTS)
    assert metrics["shuffled"] == len(TICKET_SEGMENTS) + len(FLIGHTS)


def test_stream_aircraft_rollup_shuffles_flights_once_per_wide_table(run):
    assert run("stream_aircraft_rollup", batches=1)["shuffled"] < 12 * len(FLIGHTS)


def test_full_refresh_bounds_task_size_when_selecting_latest_statuses(run, tmp_path):
    flights = [flight(n, f"FL{n}", "AAA-BBB", "09-01") for n in range(400)]
    statuses = [
        status(row, "Delayed", f"08-{day}") for row in flights for day in range(10, 30)
    ]
    source_dir = write_sources(
        tmp_path / "log", {"flights_raw": flights, "flight_statuses": statuses}
    )
    metrics = run("warehouse_full_refresh", source_dir)
    assert metrics["shuffled"] > len(
        statuses
    ), "the scan must hand the versions on, not sort them all"
    assert metrics["received"] < 5 * MAX_ROWS_PER_TASK


def test_missed_connections_bounds_task_size_when_joining_flight_outcomes(run):
    assert run("missed_connections")["received"] < 4 * MAX_ROWS_PER_TASK
