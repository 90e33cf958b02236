"""Repair cost must scale with the rows changed, not the number of flights in the batch."""

import time
from datetime import date

from pyspark.sql.streaming import DataStreamWriter

from skytally.jobs import JOBS
from skytally.operators.joins import KeyFilter
from skytally.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from skytally.streaming.inbox import open_inbox
from skytally.streaming.runner import StreamSpec, run_streams
from skytally.warehouse.layout import Warehouse
from tests.datasets import (
    DAY,
    Landing,
    utc_time,
    boarding_pass,
    flight,
    ticket,
    write_sources,
)
from tests.support import assert_same_rows, collect_dicts, rows_moved, run_reference_sql

FLIGHTS = [
    flight(n, "FL", "AAA-BBB", utc_time("08-03") + 2 * n * DAY) for n in range(30)
]
TICKET_SEGMENTS = [(ticket_no, FLIGHTS[ticket_no % 30]) for ticket_no in range(6_000)]


def test_late_tickets_do_not_shuffle_unaffected_passes_on_same_flights(
    spark, settings, tmp_path, warehouse_dir
):
    settings({TASK_ROWS_SETTING: 1_000, MAX_GROUP_ROWS_SETTING: 1_000})
    initial_tables = {
        "flights_raw": FLIGHTS,
        "ticket_flights": [ticket(*segment, 10) for segment in TICKET_SEGMENTS[31:]],
        "boarding_passes": [
            boarding_pass(*segment)
            for segment in TICKET_SEGMENTS + TICKET_SEGMENTS[20:40]
        ],
    }
    missing_tickets = [ticket(*segment, 20) for segment in TICKET_SEGMENTS[:30]] + [
        ticket(*TICKET_SEGMENTS[30], 0, fare="")
    ]
    superseding_tickets = [
        ticket(*segment, 30, "Business", "07-01") for segment in TICKET_SEGMENTS[31:61]
    ]
    refunds = [
        ticket(*segment, -10, received="08-02") for segment in TICKET_SEGMENTS[50:80]
    ]
    late_tickets = missing_tickets + superseding_tickets + refunds
    landing = Landing(tmp_path / "landing")
    live_job = JOBS["stream_live_warehouse"]
    landing.deliver(**initial_tables)
    live_job(spark, landing.folder, warehouse_dir, cutoff=date(2017, 1, 1))

    landing.deliver(ticket_flights=late_tickets)
    with rows_moved(spark, tmp_path) as metrics:
        totals = collect_dicts(live_job(spark, landing.folder, warehouse_dir))

    combined_tables = initial_tables | {
        "ticket_flights": initial_tables["ticket_flights"] + late_tickets
    }
    combined_dir = write_sources(tmp_path / "whole", combined_tables)
    boardings_df = Warehouse(spark, warehouse_dir).boardings_wide.read()
    assert_same_rows(boardings_df, run_reference_sql("boardings_wide", combined_dir))
    assert_same_rows(totals, run_reference_sql("layer_months", combined_dir))
    assert metrics["shuffled"] < len(TICKET_SEGMENTS) / 2


def test_pending_passes_are_not_processed_before_their_tickets(
    spark, monkeypatch, tmp_path, warehouse_dir
):
    landing = Landing(tmp_path / "landing")
    feeds = ["ticket_flights", "boarding_passes"]
    loads = []
    for segment in TICKET_SEGMENTS[:2]:
        landing.deliver(ticket_flights=[ticket(*segment, 10)])
    for segment in TICKET_SEGMENTS[:3]:
        landing.deliver(boarding_passes=[boarding_pass(*segment)])
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_ticket_delay(writer, handler):
        def process_batch(batch_df, batch_id):
            time.sleep(1 if "amount" in batch_df.columns else 0)
            handler(batch_df, batch_id)

        return original_foreach_batch(writer, process_batch)

    monkeypatch.setattr(
        DataStreamWriter, "foreachBatch", foreach_batch_with_ticket_delay
    )
    inbox, warehouse = open_inbox(spark, landing.folder, warehouse_dir, 3)
    specs = [
        StreamSpec(inbox.stream(feed), feed, lambda _, load: loads.append(load))
        for feed in feeds
    ]
    run_streams(warehouse, specs)
    assert [load.writer.removeprefix("stream/") for load in loads] == [
        *feeds,
        *feeds,
        feeds[1],
    ]


def test_key_filter_does_not_inline_large_key_set_in_plan(spark):
    keys_df = spark.range(0, 90_000, 3)
    filtered_df = KeyFilter(keys_df, "id").exactly(spark.range(100_000))
    assert (
        "LocalRelation"
        not in filtered_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_same_rows(filtered_df, keys_df)
