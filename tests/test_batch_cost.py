"""Micro-batch I/O must scale with the batch size, not with the table history."""

import pytest

from skytally.jobs import JOBS
from skytally.streaming.boarding import BOARDING_SESSIONS, GATE_SCANS
from skytally.warehouse.layout import Warehouse
from tests.datasets import DAY, Landing, utc_time, boarding_pass, flight, status, ticket
from tests.support import rows_moved

FLIGHTS = [
    flight(day, "FL", "AAA-BBB", utc_time("09-01") + day * DAY, "S99")
    for day in range(30)
]
STREAMS = (
    "stream_boardings_wide",
    "stream_status_upsert",
    "stream_oversale_alerts",
    "stream_boarding_sessions",
    "stream_airport_punctuality",
)


def make_traffic_feeds(flights, numbers):
    legs = [(number, row) for row in flights for number in numbers]
    status_flights = [
        (1000 * row[0] + number, f"FL{number}", row[2]) for number, row in legs
    ]
    return {
        "ticket_flights": [ticket(*leg, 10) for leg in legs],
        "boarding_passes": [boarding_pass(*leg) for leg in legs],
        "flight_statuses": [
            status(flight_row, "Scheduled", "08-01") for flight_row in status_flights
        ],
    }


@pytest.mark.parametrize("job", STREAMS)
def test_small_batch_does_not_scan_or_rewrite_history(spark, settings, tmp_path, job):
    # Small files simulate the row groups of a large table.
    settings({"spark.sql.files.maxRecordsPerFile": 400})
    landing = Landing(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    history = make_traffic_feeds(FLIGHTS, range(400))
    landing.deliver(
        aircrafts=[("S99", "Roomy", 5000, 999)], flights_raw=FLIGHTS, **history
    )
    JOBS[job](spark, landing.folder, warehouse_dir, batches=1)

    new_flight = flight(30, "FL", "AAA-BBB", "09-30 12:00", "S99")
    landing.deliver(
        flights_raw=[new_flight], **make_traffic_feeds([FLIGHTS[1], FLIGHTS[28]], [400])
    )
    with rows_moved(spark, tmp_path) as row_counts:
        JOBS[job](spark, landing.folder, warehouse_dir, batches=1)
    assert 0 < row_counts["read"] < len(history["ticket_flights"]) / 4
    assert 0 < row_counts["written"] < 20


def test_housekeeping_compacts_monitor_tables(spark, tmp_path, warehouse_dir):
    landing = Landing(tmp_path / "landing")
    for ticket_no in range(2):
        landing.deliver(boarding_passes=[boarding_pass(ticket_no, FLIGHTS[0])])
    JOBS["stream_boarding_sessions"](spark, landing.folder, warehouse_dir, batches=2)
    assert (
        JOBS["warehouse_housekeeping"](spark, warehouse_dir, max_loads=1).count() == 4
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert BOARDING_SESSIONS.table(warehouse).read().count() == 1
    assert len(warehouse.table(GATE_SCANS).read().inputFiles()) == 1
