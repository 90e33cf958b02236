"""Streaming job that resumes from a bulk load and keeps all nine layers up to date.

The four feeds are streamed concurrently, so a ticket or pass may be stored before its parent, or
joined to a parent row that is later superseded by one with an earlier received time. Each batch of
flights or tickets therefore also repairs the stored rows that depend on it. Once the streams have
caught up, the layers match the result of a full refresh.
"""

from datetime import date
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import HISTORY_END
from skytally.functions.dates import month_key
from skytally.functions.kpis import to_money
from skytally.operators.joins import union_labelled
from skytally.sources.feeds import FEEDS
from skytally.sources.tables import Load
from skytally.streaming.inbox import DEFAULT_BATCHES, Inbox, open_inbox
from skytally.streaming.pipeline import append_arriving_flights, build_layer_stream
from skytally.streaming.runner import run_streams
from skytally.warehouse.bulk import bulk_load_of
from skytally.warehouse.deliveries import append_passes, append_tickets
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import add_to_mart, attach_mart
from skytally.warehouse.refresh import refresh_warehouse
from skytally.warehouse.repair import (
    repair_passes,
    repair_passes_after_sales,
    repair_tickets,
)
from skytally.warehouse.status_merge import append_statuses
from skytally.warehouse.summaries import attach_rollup


def stream_all_feeds(inbox: Inbox, every_seconds: int | None = None) -> None:
    """Stream all feeds through the layers, restarting from the new bulk load after a rebuild."""
    warehouse = inbox.warehouse

    def load_flights(batch_df: DataFrame, load: Load) -> None:
        add_to_mart(
            warehouse,
            append_arriving_flights(inbox.sources, warehouse, batch_df, load),
            load,
        )
        repair_tickets(warehouse, batch_df)
        repair_passes(warehouse, batch_df)

    def load_tickets(batch_df: DataFrame, load: Load) -> None:
        add_to_mart(warehouse, append_tickets(warehouse, batch_df, load), load)
        repair_passes_after_sales(warehouse, batch_df)

    def load_passes(batch_df: DataFrame, load: Load) -> None:
        add_to_mart(warehouse, append_passes(warehouse, batch_df, load), load)

    def get_bulk_loads() -> list[Load | None]:
        return [bulk_load_of(layer) for layer in warehouse.layers.values()]

    handlers = {
        "flights_raw": load_flights,
        "flight_statuses": partial(append_statuses, warehouse),
        "ticket_flights": load_tickets,
        "boarding_passes": load_passes,
    }
    while True:
        initial_bulk_loads = get_bulk_loads()
        attach_mart(warehouse)
        attach_rollup(warehouse)
        specs = [
            build_layer_stream(inbox, feed, handler)
            for feed, handler in handlers.items()
        ]
        try:
            return run_streams(warehouse, specs, every_seconds)
        except StreamingQueryException:
            if get_bulk_loads() == initial_bulk_loads:
                raise


def layer_months(warehouse: Warehouse) -> DataFrame:
    """Return row counts and control totals per layer and departure month (0 for raw layers)."""
    date_col = "departure_date"
    revenue_expr = "amount AS revenue"
    passenger_expr = "1L AS passengers"
    measures = (date_col, "revenue", "boarded_count AS passengers", "ask", "rpk")
    layer_dfs = {
        warehouse.raw_flights: warehouse.raw_flights.read().select(),
        warehouse.raw_tickets: warehouse.raw_tickets.read().selectExpr(revenue_expr),
        warehouse.raw_passes: warehouse.raw_passes.read().selectExpr(passenger_expr),
        warehouse.flights: warehouse.flights.read().select(date_col, "ask"),
        warehouse.statuses: warehouse.current_statuses().select(date_col),
        warehouse.tickets_wide: warehouse.tickets_wide.read().selectExpr(
            date_col, revenue_expr
        ),
        warehouse.boardings_wide: warehouse.boardings_wide.read().selectExpr(
            date_col, passenger_expr, "distance_km AS rpk"
        ),
        warehouse.mart: warehouse.metrics().selectExpr(*measures),
        warehouse.rollup: warehouse.rollup.read().selectExpr(*measures),
    }
    combined_df = union_labelled(
        "layer", {table.spec.name: df for table, df in layer_dfs.items()}
    )
    return combined_df.groupBy(
        "layer", F.zeroifnull(month_key(date_col)).alias("departure_month")
    ).agg(
        F.count("*").alias("row_count"),
        to_money(F.sum("revenue")).alias("revenue"),
        *(F.sum(name).alias(name) for name in ("passengers", "ask", "rpk")),
    )


def stream_live_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    cutoff: date = HISTORY_END,
    every_seconds: int | None = None,
) -> DataFrame:
    """Stream all four feeds concurrently, update every layer and return monthly layer totals.

    If `every_seconds` is set, the job polls for new files at that interval until it is stopped.
    If the warehouse has no mart, rows received before `cutoff` are bulk loaded first.
    """
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare(*FEEDS)
    if not warehouse.mart.exists():
        refresh_warehouse(warehouse, inbox.sources, cutoff)
    stream_all_feeds(inbox, every_seconds)
    return layer_months(warehouse)
