"""Compare every job that has an exact result to its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.jobs import JOBS
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING
from skytally.plain_sql import statement_names
from tests.datasets import write_sources
from tests.support import assert_same_rows, collect_dicts, run_reference_sql

# A job's reference SQL statement has the same name as the job, unless overridden here.
STATEMENTS_BY_JOB = {name: name for name in JOBS if name in statement_names()} | {
    "warehouse_full_refresh": "layer_totals",
    "stream_live_warehouse": "layer_months",
    "stream_flights_enriched": "flights_enriched",
    "stream_flights_changing_dictionaries": "flights_as_of_arrival",
    "stream_tickets_wide": "tickets_wide",
    "stream_boardings_wide": "boardings_wide",
    "stream_flight_metrics": "flight_metrics",
    "stream_aircraft_rollup": "aircraft_daily_rollup",
    "stream_route_dashboard": "route_dashboard",
    "stream_status_upsert": "current_statuses",
    "stream_airport_punctuality": "airport_punctuality",
    "stream_sales_windows": "sales_windows",
    "stream_ticket_dedup": "distinct_sales",
    "stream_oversale_alerts": "oversale_alerts",
    "stream_ticket_pass_match": "leg_matches",
    "stream_boarding_sessions": "boarding_sessions",
}


@pytest.fixture(scope="module")
def messy_results(spark, messy_dir, request):
    """Map each selected job to a future of its rows. Jobs mostly wait on small data, so run them concurrently."""
    tests = (
        test for test in request.session.items if "messy_results" in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in tests]

    def collect_job_rows(job):
        return collect_dicts(JOBS[job](spark, messy_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(collect_job_rows, job) for job in jobs}


@pytest.mark.parametrize("job", STATEMENTS_BY_JOB)
def test_matches_reference_sql_on_messy_feeds(messy_results, messy_dir, job):
    expected = run_reference_sql(STATEMENTS_BY_JOB[job], messy_dir)
    assert expected, "the data should give this job something to find"
    assert_same_rows(messy_results[job].result(), expected)


@pytest.mark.parametrize(
    "job",
    [
        "boardings_wide",
        "colocated_ticket_pass_match",
        "delay_propagation",
        "disruption_streaks",
        "fare_outliers",
        "flight_metrics",
        "incremental_batch_load",
        "origin_destination_flows",
        "parent_link_audit",
        "quality_gated_load",
        "status_history",
        "ticket_legs",
    ],
)
def test_matches_reference_sql_when_groups_exceed_row_limit(
    spark, settings, messy_dir, job
):
    settings({MAX_GROUP_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(JOBS[job](spark, messy_dir), run_reference_sql(job, messy_dir))


@pytest.mark.parametrize(
    "job",
    [
        "flight_source_check",
        "repeated_key_audit",
        "route_performance",
        "source_profile",
        "warehouse_full_refresh",
    ],
)
def test_matches_reference_sql_on_empty_feeds(spark, tmp_path, job):
    empty_dir = write_sources(tmp_path, {})
    assert_same_rows(
        JOBS[job](spark, empty_dir),
        run_reference_sql(STATEMENTS_BY_JOB[job], empty_dir),
    )
