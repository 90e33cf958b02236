"""Full refresh of individual layers or the entire warehouse from the sources.

Each step overwrites its table atomically, so it is safe to rerun after an interruption. Refreshing
a single layer leaves downstream layers unchanged. A refresh resets the layer's delivery and stream
history and records which source files it loaded. Deliveries can then be replayed, and streams
resume with the rows that the refresh did not read.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.dates import month_key
from skytally.functions.kpis import sum_money
from skytally.operators.joins import union_all, union_labelled
from skytally.plans.dictionaries import get_latest_versions
from skytally.plans.flights import enrich_flights
from skytally.plans.mart import build_mart
from skytally.plans.statuses import get_latest_statuses_from_log
from skytally.plans.wide import widen_passes, widen_tickets
from skytally.sources.feeds import FEEDS, Sources
from skytally.sources.tables import Load
from skytally.warehouse.bulk import begin_bulk_load
from skytally.warehouse.colocation import widen_stored_passes, widen_stored_tickets
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import rebuild_mart, replace_mart
from skytally.warehouse.summaries import attach_rollup, rename_dashboard_cities


def reload_feed(
    warehouse: Warehouse,
    sources: Sources,
    feed: str,
    widen: Callable[[DataFrame], DataFrame],
    before: date | None = None,
) -> DataFrame:
    """Overwrite a feed's raw and wide tables and return the wide rows.

    Both must match the source row count, limited to rows received prior to `before` if it is set.
    """
    df, load = begin_bulk_load(warehouse, sources, feed, before)
    return _reload_raw_and_wide(warehouse, feed, df, widen, load, df.count())


def refresh_flights(
    warehouse: Warehouse, sources: Sources, before: date | None = None
) -> DataFrame:
    """Overwrite the raw and enriched flight tables."""
    enrich = partial(enrich_flights, dictionaries=sources.dictionaries)
    return reload_feed(warehouse, sources, "flights_raw", enrich, before)


def refresh_statuses(
    warehouse: Warehouse, sources: Sources, before: date | None = None
) -> DataFrame:
    """Overwrite the status table with the latest status per flight number and day."""
    status_log, load = begin_bulk_load(warehouse, sources, "flight_statuses", before)
    return warehouse.statuses.reload(get_latest_statuses_from_log(status_log), [load])


def refresh_tickets(
    warehouse: Warehouse,
    sources: Sources,
    flights: DataFrame,
    before: date | None = None,
) -> DataFrame:
    """Overwrite the raw and wide ticket tables."""
    warehouse.size_buckets_for(sources)
    tickets, load = begin_bulk_load(warehouse, sources, "ticket_flights", before)
    count = tickets.count()
    if warehouse.raw_tickets.runs_filled_by(count):
        stored = warehouse.raw_tickets.reload(tickets, [load], count)
        wide = widen_stored_tickets(warehouse, stored, flights)
        return warehouse.tickets_wide.reload(wide, [load], count)
    widen = partial(widen_tickets, flights=flights)
    return _reload_raw_and_wide(
        warehouse, "ticket_flights", tickets, widen, load, count
    )


def refresh_passes(
    warehouse: Warehouse, sources: Sources, flights: DataFrame
) -> DataFrame:
    """Overwrite the raw and wide boarding pass tables, using fares from the source tickets."""
    widen = partial(widen_passes, tickets=sources.tickets, flights=flights)
    return reload_feed(warehouse, sources, "boarding_passes", widen)


def refresh_wide_layers(
    warehouse: Warehouse, sources: Sources, before: date | None = None
) -> None:
    """Refresh flights, tickets and passes in order, using a bucketed join of passes to tickets."""
    flights = refresh_flights(warehouse, sources, before)
    refresh_tickets(warehouse, sources, flights, before)
    passes, load = begin_bulk_load(warehouse, sources, "boarding_passes", before)
    count = passes.count()
    stored = warehouse.raw_passes.reload(passes, [load], count)
    warehouse.boardings_wide.reload(
        widen_stored_passes(warehouse, stored, flights), [load], count
    )


def refresh_warehouse(
    warehouse: Warehouse, sources: Sources, before: date | None = None
) -> None:
    """Rebuild all nine layers, optionally using only source rows received prior to `before`."""
    # Fail fast on a source schema mismatch, before anything is written.
    sources.read_all(*FEEDS, "airports", "aircrafts")
    steps = (refresh_wide_layers, refresh_statuses)
    run_concurrently(
        warehouse.spark, *(partial(step, warehouse, sources, before) for step in steps)
    )
    rebuild_mart(warehouse)
    attach_rollup(warehouse)


def layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return each layer's row count, revenue and passenger count.

    Revenue and passenger totals should match across the layers that have them.
    """
    revenue = sum_money("amount").alias("revenue")
    passengers = F.count("*").alias("passengers")
    measures = [
        sum_money("revenue").alias("revenue"),
        F.zeroifnull(F.sum("boarded_count")).alias("passengers"),
    ]
    totals_by_layer = {
        warehouse.raw_flights: [],
        warehouse.raw_tickets: [revenue],
        warehouse.raw_passes: [passengers],
        warehouse.flights: [],
        warehouse.statuses: [],
        warehouse.tickets_wide: [revenue],
        warehouse.boardings_wide: [passengers],
        warehouse.mart: measures,
        warehouse.rollup: measures,
    }
    row_count = F.count("*").alias("row_count")
    return union_all(
        layer.read().agg(F.lit(layer.spec.name).alias("layer"), row_count, *totals)
        for layer, totals in totals_by_layer.items()
    )


def warehouse_full_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine layers from the sources and return each layer's control totals.

    Flights load first, then tickets, then passes. If a wide table's row count differs from its
    source's, the job fails before the next load starts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_warehouse(warehouse, Sources(spark, source_dir))
    return layer_totals(warehouse)


def flights_enriched(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every flight with its departure date, distance and available seat-kilometres."""
    return refresh_flights(Warehouse(spark, warehouse_dir), Sources(spark, source_dir))


def current_statuses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest status per flight number and departure date."""
    return refresh_statuses(Warehouse(spark, warehouse_dir), Sources(spark, source_dir))


def tickets_wide(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every ticket row with its flight attributes, partitioned by departure month."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    flights = enrich_flights(sources.flights, sources.dictionaries)
    return refresh_tickets(warehouse, sources, flights)


def boardings_wide(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every boarding pass with its fare and flight, partitioned by departure month."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    flights = enrich_flights(sources.flights, sources.dictionaries)
    return refresh_passes(warehouse, sources, flights)


def monthly_wide_layout(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write both wide tables and return statistics for each departure month partition."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_wide_layers(warehouse, Sources(spark, source_dir))
    tables = (warehouse.tickets_wide, warehouse.boardings_wide)
    stored = union_labelled(
        "layer", {table.spec.name: table.read() for table in tables}
    )
    return stored.groupBy(
        "layer", month_key("departure_date").alias("departure_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("flight_id").alias("flights"),
        F.min("departure_date").alias("first_day"),
        F.max("departure_date").alias("last_day"),
    )


def flight_metrics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart: ASK, revenue, passengers and RPK by day, route, aircraft and flight number."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replace_mart(warehouse, build_mart(sources.delivery, sources.dictionaries))
    return warehouse.mart.read()


def aircraft_daily_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart and a rollup of its four measures by day and aircraft model."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replace_mart(warehouse, build_mart(sources.delivery, sources.dictionaries))
    attach_rollup(warehouse)
    return warehouse.rollup.read()


def dictionary_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite both dictionaries with the latest version of each code and return their union.

    Subsequent deliveries, streams and served reports use the stored dictionaries.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    latest = get_latest_versions(sources.dictionaries, sources.dictionary_changes)
    aircrafts, airports = run_concurrently(
        spark,
        lambda: warehouse.aircrafts.replace(latest.aircrafts),
        lambda: warehouse.airports.replace(latest.airports),
    )
    rename_dashboard_cities(warehouse)
    entries = {
        "aircraft": aircrafts.withColumnsRenamed(
            {"aircraft_code": "code", "model": "name"}
        ),
        "airport": airports.withColumnsRenamed(
            {"airport_code": "code", "airport_name": "name"}
        ),
    }
    combined = union_labelled("dictionary", entries)
    return combined.select(
        *(col for col in combined.columns if col != "changed_at"), "changed_at"
    )


def trial_load(spark: SparkSession, source_dir: str, rows: int = 20) -> DataFrame:
    """Dry-run the flight load on a few rows in temporary tables and return the enriched rows."""
    sources = Sources(spark, source_dir)
    temp = Warehouse(spark)
    raw = temp.raw_flights.replace(sources.flights.limit(rows))
    return temp.flights.replace(
        enrich_flights(raw, sources.dictionaries), expect_rows=raw.count()
    )


def _reload_raw_and_wide(
    warehouse: Warehouse,
    feed: str,
    rows: DataFrame,
    widen: Callable[[DataFrame], DataFrame],
    load: Load,
    count: int,
) -> DataFrame:
    _, wide = run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw[feed].reload(rows, [load], count),
        lambda: warehouse.layers[feed].reload(widen(rows), [load], count),
    )
    return wide
