"""A warehouse bucketed by flight ranges (runs) produces the same results with one shuffle per row."""

import pytest

from skytally.jobs import JOBS
from skytally.operators.joins import colocated_lookup_join
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from skytally.sources.buckets import BUCKETS_SETTING
from skytally.sources.feeds import Sources
from skytally.warehouse.colocation import match_stored_tickets_to_passes
from skytally.warehouse.layout import Warehouse
from tests.datasets import DAY, utc_time, boarding_pass, flight, ticket, write_sources
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    rows_moved,
    run_reference_sql,
    crash_after_publish,
)

FLIGHTS = [
    flight(n, "FL", "AAA-BBB", utc_time("09-25") + n // 50 * DAY) for n in range(500)
]
LEGS = [(ticket_no, FLIGHTS[ticket_no % 500]) for ticket_no in range(8_000)]
FEEDS = {
    "flights_raw": FLIGHTS,
    "ticket_flights": [
        ticket(*leg, 10, received="08-01" if leg[0] % 3 else "09-02") for leg in LEGS
    ],
    "boarding_passes": [boarding_pass(*leg) for leg in LEGS],
}
HOT_KEY_LEGS = [(ticket_no, FLIGHTS[7]) for ticket_no in range(2_000)]


@pytest.fixture(autouse=True)
def small_tasks(settings):
    settings(
        {TASK_ROWS_SETTING: 1_000, MAX_GROUP_ROWS_SETTING: 1_000, BUCKETS_SETTING: 8}
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_raw_and_wide_tables_load_with_one_shuffle(spark, tmp_path, warehouse_dir):
    source_dir = write_sources(tmp_path / "feeds", FEEDS)
    with rows_moved(spark, tmp_path) as row_counts:
        rollup = collect_dicts(
            JOBS["stream_aircraft_rollup"](spark, source_dir, warehouse_dir, batches=1)
        )
    assert_same_rows(rollup, run_reference_sql("aircraft_daily_rollup", source_dir))
    assert row_counts["shuffled"] < 3 * len(LEGS), "a leg has a ticket and a pass"
    assert "Exchange" not in get_executed_plan(
        match_stored_tickets_to_passes(Warehouse(spark, warehouse_dir))
    )


def test_wide_tables_and_colocated_join_match_reference_sql_on_messy_feeds(
    spark, settings, messy_dir, warehouse_dir
):
    settings({BUCKETS_SETTING: 4})
    JOBS["monthly_wide_layout"](spark, messy_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.raw_passes.runs_filled_by(warehouse.raw_passes.read().count())
    for table in (warehouse.tickets_wide, warehouse.boardings_wide):
        assert_same_rows(table.read(), run_reference_sql(table.spec.name, messy_dir))
    assert_same_rows(
        match_stored_tickets_to_passes(warehouse),
        run_reference_sql("colocated_ticket_pass_match", messy_dir),
    )


def test_load_with_new_hot_key_loses_no_rows_after_crash(
    spark, tmp_path, warehouse_dir
):
    skewed_feeds = {
        "ticket_flights": [
            ticket(*leg, 20, received="09-03") for leg in HOT_KEY_LEGS[100:]
        ],
        "boarding_passes": [boarding_pass(*leg) for leg in HOT_KEY_LEGS + LEGS[:500]],
    }
    first_dir = write_sources(tmp_path / "1", FEEDS)
    second_dir = write_sources(tmp_path / "2", skewed_feeds)
    JOBS["load_delivery"](spark, first_dir, warehouse_dir, "first")
    with crash_after_publish("ticket_flights"):
        JOBS["load_delivery"](spark, second_dir, warehouse_dir, "second")
    JOBS["load_delivery"](spark, second_dir, warehouse_dir, "second")

    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.raw_tickets.runs()
    assert warehouse.raw_tickets.outside_buckets(warehouse.raw_tickets.read())
    combined_feeds = {
        feed: rows + skewed_feeds.get(feed, []) for feed, rows in FEEDS.items()
    }
    combined_dir = write_sources(tmp_path / "both", combined_feeds)
    for table in (warehouse.tickets_wide, warehouse.boardings_wide):
        assert_same_rows(table.read(), run_reference_sql(table.spec.name, combined_dir))
    assert_same_rows(
        match_stored_tickets_to_passes(warehouse),
        run_reference_sql("colocated_ticket_pass_match", combined_dir),
    )


def test_hot_key_in_initial_load_disables_range_bucketing(spark, tmp_path):
    tickets = FEEDS["ticket_flights"] + [ticket(*leg, 20) for leg in HOT_KEY_LEGS]
    warehouse = Warehouse(spark)
    warehouse.size_buckets_for(
        Sources(spark, write_sources(tmp_path, {"ticket_flights": tickets}))
    )
    assert warehouse.raw_tickets.runs() is None


def test_colocated_lookup_join_takes_first_match_and_never_matches_null_keys(spark):
    left_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    versions = [(1, 2, "a"), (1, 1, "b"), (3, 1, "c"), (None, 1, "d")]
    lookup_df = spark.createDataFrame(versions, "key int, version int, name string")
    joined_df = colocated_lookup_join(
        left_df, lookup_df, ["key"], ["name"], ["version"]
    )
    expected = [(1, "b"), (1, "b"), (2, None), (None, None)]
    assert_same_rows(joined_df, [{"key": key, "name": name} for key, name in expected])
