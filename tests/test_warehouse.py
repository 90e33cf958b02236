"""Tests for the tables written by batch jobs, including crash recovery and reruns."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skytally.defaults import REPORT_WINDOW
from skytally.errors import ReconciliationError, SchemaMismatchError, SkytallyError
from skytally.quality.exports import QUARANTINE, ticket_export_ingest
from skytally.quality.flights import INVALID_FLIGHTS, flight_validation
from skytally.quality.revenue import revenue_reconciliation
from skytally.reports import served
from skytally.sources.feeds import Delivery, Sources
from skytally.sources.tables import Load
from skytally.warehouse.deliveries import append_delivery, load_delivery
from skytally.warehouse.housekeeping import warehouse_housekeeping
from skytally.warehouse.layout import MART, Warehouse, read_window
from skytally.warehouse.maintenance import mart_compaction, month_restatement
from skytally.warehouse.mart import add_to_mart, attach_mart
from skytally.warehouse.refresh import (
    flight_metrics,
    trial_load,
    warehouse_full_refresh,
)
from skytally.warehouse.repair import repair_passes, repair_tickets
from skytally.warehouse.status_merge import status_delivery_merge
from skytally.warehouse.summaries import attach_rollup
from tests.datasets import EXPORT_LINES, tiny_airline, write_sources
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    crash_before_publish,
    collect_tuples,
)


@pytest.fixture(scope="module")
def loaded(spark, tiny_dir, messy_dir, tmp_path_factory):
    """Return a warehouse refreshed from the messy dataset after an interrupted refresh from the tiny one."""
    warehouse_path = str(tmp_path_factory.mktemp("loaded"))
    with crash_before_publish("flight_metrics"):
        warehouse_full_refresh(spark, tiny_dir, warehouse_path)
    warehouse_full_refresh(spark, messy_dir, warehouse_path)
    return Warehouse(spark, warehouse_path)


def test_full_refresh_overwrites_existing_data(loaded, messy_dir):
    layers = (
        loaded.flights,
        loaded.statuses,
        loaded.tickets_wide,
        loaded.boardings_wide,
    )
    for table in (*layers, loaded.mart, loaded.rollup):
        assert_same_rows(table.read(), run_reference_sql(table.spec.name, messy_dir))
    for table in (loaded.raw_flights, loaded.raw_tickets, loaded.raw_passes):
        assert_same_rows(
            table.read(), Sources(loaded.spark, messy_dir).read(table.spec.name)
        )


def test_wide_tables_are_sorted_timestamped_and_partition_pruned(loaded):
    for table in (loaded.tickets_wide, loaded.boardings_wide):
        files = read_window(table, REPORT_WINDOW).inputFiles()
        assert {Path(file).parent.name for file in files} == {"departure_month=201609"}
        for file in files:
            rows = pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
            sort_keys = collect_tuples(rows, "flight_no", "departure_date", "ticket_no")
            assert sort_keys == sorted(sort_keys)
            assert all(row["inserted_at"] for row in rows)


def test_report_fails_on_empty_warehouse(spark, tiny_dir, warehouse_dir):
    with pytest.raises(SkytallyError, match="nothing was loaded"):
        served.served_performance(spark, tiny_dir, warehouse_dir)


def test_reconciliation_fails_when_mart_differs_from_source_tickets(
    spark, loaded, messy_dir, tiny_dir
):
    assert not revenue_reconciliation(spark, messy_dir, loaded.location.path).isEmpty()
    with pytest.raises(ReconciliationError, match="201607: tickets 0.00"):
        revenue_reconciliation(spark, tiny_dir, loaded.location.path)


def test_interrupted_delivery_resumes_without_duplicates(
    spark, tiny_dir, warehouse_dir
):
    with crash_before_publish("boardings_wide"):
        load_delivery(spark, tiny_dir, warehouse_dir, "monday")
    for _ in range(2):
        mart_df = load_delivery(spark, tiny_dir, warehouse_dir, "monday")
        assert_same_rows(mart_df, run_reference_sql("flight_metrics", tiny_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    assert_same_rows(warehouse.raw_tickets.read(), Sources(spark, tiny_dir).tickets)
    assert_same_rows(
        warehouse.tickets_wide.read(), run_reference_sql("tickets_wide", tiny_dir)
    )


def test_delivery_with_mismatched_schema_writes_nothing(spark, tiny_dir):
    sources = Sources(spark, tiny_dir)
    warehouse = Warehouse(spark)
    delivery = Delivery(
        sources.flights, sources.tickets, sources.passes.drop("seat_no")
    )
    with pytest.raises(SchemaMismatchError):
        append_delivery(warehouse, "monday", delivery, sources.dictionaries)
    assert not warehouse.raw_flights.exists()


def test_repairs_recover_from_crashes_and_apply_once(
    spark, tiny_dir, tmp_path, warehouse_dir
):
    tables = tiny_airline()
    late_tables = {"flights_raw": [tables["flights_raw"].pop(0)]}
    load_delivery(
        spark, write_sources(tmp_path / "first", tables), warehouse_dir, "first"
    )
    load_delivery(
        spark, write_sources(tmp_path / "late", late_tables), warehouse_dir, "late"
    )
    warehouse = Warehouse(spark, warehouse_dir)

    for table_name in ("tickets_wide", "flight_metrics"):
        with crash_before_publish(table_name):
            repair_tickets(warehouse)
    assert repair_tickets(warehouse).isEmpty()
    row_count_changes = collect_tuples(
        repair_passes(warehouse), "departure_date", "rows_change"
    )
    assert sorted(row_count_changes) == [(date(1970, 1, 1), -7), (date(2016, 9, 1), 7)]

    assert_same_rows(
        warehouse.tickets_wide.read(), run_reference_sql("tickets_wide", tiny_dir)
    )
    assert_same_rows(
        warehouse.boardings_wide.read(), run_reference_sql("boardings_wide", tiny_dir)
    )
    assert_same_rows(warehouse.metrics(), run_reference_sql("flight_metrics", tiny_dir))


def test_compaction_preserves_totals_even_when_interrupted(
    spark, tiny_dir, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    expected_totals = run_reference_sql("flight_metrics", tiny_dir)
    with crash_before_publish("flight_metrics", skip=1):
        mart_compaction(spark, tiny_dir, warehouse_dir)
    assert warehouse.mart.read().count() > len(expected_totals)
    assert_same_rows(warehouse.metrics(), expected_totals)
    mart_compaction(spark, tiny_dir, warehouse_dir)
    assert_same_rows(warehouse.mart.read(), expected_totals)


def test_partition_exceeding_load_limit_is_compacted(
    spark, tiny_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr("skytally.warehouse.mart.MAX_LOADS_PER_MONTH", 2)
    flight_metrics(spark, tiny_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    october_df = warehouse.mart.read([201610])
    for batch_id in (0, 1, 1):
        add_to_mart(warehouse, october_df, Load("more", batch_id))
    assert collect_tuples(warehouse.mart.read([201610]), "revenue") == [(21000,)]


def test_all_zero_rollup_row_is_retained_only_while_mart_has_matching_rows(spark):
    warehouse = Warehouse(spark)
    attach_mart(warehouse)
    attach_rollup(warehouse)
    steps = [
        ("FL1", 5, [(5,)]),
        ("FL2", -5, [(0,)]),
        ("FL1", -5, [(-5,)]),
        ("FL2", 5, []),
    ]
    for batch_id, (flight_no, amount, expected) in enumerate(steps):
        row = (
            date(2016, 9, 1),
            "AAA",
            "BBB",
            "X99",
            flight_no,
            0.0,
            Decimal(amount),
            0,
            0.0,
        )
        add_to_mart(
            warehouse,
            spark.createDataFrame([row], MART.schema),
            Load("sales", batch_id),
        )
        assert collect_tuples(warehouse.rollup.read(), "revenue") == expected


def test_housekeeping_compacts_loads_and_preserves_rows(spark, tiny_dir, warehouse_dir):
    for delivery_name in ("monday", "tuesday"):
        load_delivery(spark, tiny_dir, warehouse_dir, delivery_name)
    wide_table = Warehouse(spark, warehouse_dir).tickets_wide
    before_df = wide_table.read(load_time=True)
    superseded_tables = collect_tuples(
        warehouse_housekeeping(spark, warehouse_dir, max_loads=2), "table_name"
    )
    assert superseded_tables == [
        ("aircraft_daily_rollup",)
    ], "only Monday's rollup was superseded"
    unused_folders = collect_tuples(
        warehouse_housekeeping(spark, warehouse_dir, max_loads=1), "unused_folder"
    )
    after_df = wide_table.read(load_time=True)
    assert_same_rows(after_df, before_df)
    assert len(after_df.inputFiles()) < len(before_df.inputFiles())
    assert all(
        any(folder in file for (folder,) in unused_folders)
        for file in before_df.inputFiles()
    )
    assert not any(
        folder in file for (folder,) in unused_folders for file in after_df.inputFiles()
    )


def test_restatement_is_idempotent_and_rewrites_only_target_partition(
    spark, messy_dir, warehouse_dir
):
    with crash_before_publish("flight_metrics", skip=1):
        month_restatement(spark, messy_dir, warehouse_dir)
    mart_table = Warehouse(spark, warehouse_dir).mart
    other_partition_files = set(mart_table.read().inputFiles()) - set(
        mart_table.read([201609]).inputFiles()
    )
    for _ in range(2):
        month_restatement(spark, messy_dir, warehouse_dir)
    assert_same_rows(
        mart_table.read(), run_reference_sql("month_restatement", messy_dir)
    )
    assert other_partition_files < set(mart_table.read().inputFiles())


def test_status_merge_is_idempotent(spark, messy_dir, warehouse_dir):
    with crash_before_publish("current_statuses", skip=1):
        status_delivery_merge(spark, messy_dir, warehouse_dir)
    first_merge_df = status_delivery_merge(spark, messy_dir, warehouse_dir)
    second_merge_df = status_delivery_merge(spark, messy_dir, warehouse_dir)
    assert_same_rows(
        first_merge_df, run_reference_sql("status_delivery_merge", messy_dir)
    )
    assert set(collect_tuples(second_merge_df, "action")) == {
        ("stale",),
        ("untouched",),
    }
    stored_df = Warehouse(spark, warehouse_dir).statuses.read()
    assert_same_rows(stored_df, run_reference_sql("current_statuses", messy_dir))


def test_trial_load_stores_up_to_twenty_source_rows(spark, messy_dir, tiny_dir):
    key_columns = ("flight_id", "scheduled_departure", "received_at")
    sample_keys = collect_tuples(trial_load(spark, messy_dir), *key_columns)
    assert len(sample_keys) == 20
    assert set(sample_keys) <= set(
        collect_tuples(run_reference_sql("flights_enriched", messy_dir), *key_columns)
    )
    assert_same_rows(
        trial_load(spark, tiny_dir), run_reference_sql("flights_enriched", tiny_dir)
    )


def test_invalid_flights_are_stored_with_all_rule_violations(
    spark, tiny_dir, warehouse_dir
):
    flight_validation(spark, tiny_dir, warehouse_dir)
    stored_df = Warehouse(spark, warehouse_dir).table(INVALID_FLIGHTS).read()
    invalid_flight = tiny_airline()["flights_raw"][-1]
    assert collect_tuples(stored_df) == [
        (*invalid_flight, ["unknown_aircraft", "unknown_airport"])
    ]


def test_invalid_export_lines_are_quarantined_with_reason(
    spark, messy_dir, warehouse_dir
):
    ticket_export_ingest(spark, messy_dir, warehouse_dir)
    quarantined_df = Warehouse(spark, warehouse_dir).table(QUARANTINE).read()
    rejected = {
        line: verdict for line, verdict in EXPORT_LINES.items() if verdict != "ok"
    }
    assert dict(collect_tuples(quarantined_df, "raw_line", "verdict")) == rejected
