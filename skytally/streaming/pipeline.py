"""Streaming ingestion that loads each micro-batch into its wide table and then the mart.

Flights are processed before tickets, and tickets before passes, so each row can join to any parent
that has already arrived. The jobs share streams and checkpoints, and can be mixed on one warehouse.
After a layer is rebuilt, its stream starts from a new checkpoint and ingests only the rows that the
rebuild did not read.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.defaults import ROLLUP_START
from skytally.errors import ConcurrentWriteError
from skytally.plans.dictionaries import build_validity_periods
from skytally.sources.feeds import Sources
from skytally.sources.tables import Load
from skytally.streaming.inbox import DEFAULT_BATCHES, Inbox, open_inbox
from skytally.streaming.runner import StreamSpec, run_streams
from skytally.warehouse.bulk import bulk_load_of
from skytally.warehouse.deliveries import append_flights, append_passes, append_tickets
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import add_to_mart, attach_mart
from skytally.warehouse.refresh import refresh_tickets
from skytally.warehouse.summaries import attach_dashboard, attach_rollup


def build_layer_stream(
    inbox: Inbox, feed: str, handler: Callable[[DataFrame, Load], None]
) -> StreamSpec:
    """Build a stream spec for the rows not yet loaded into a feed's layer."""
    layer = inbox.warehouse.layers[feed]
    bulk_load = bulk_load_of(layer)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if bulk_load_of(layer) != bulk_load:
            raise ConcurrentWriteError(
                f"{layer.spec.name} was rebuilt; start its stream again"
            )
        if not (bulk_load and batch_df.isEmpty()):
            handler(batch_df, load)

    return StreamSpec(
        inbox.stream(feed, bulk_load),
        f"{feed}-after-{bulk_load.writer}" if bulk_load else feed,
        process_batch,
    )


def append_arriving_flights(
    sources: Sources, warehouse: Warehouse, flights: DataFrame, load: Load
) -> DataFrame:
    """Call `append_flights` with the stored lookup tables, falling back to the source ones."""
    return append_flights(warehouse, flights, load, warehouse.dictionaries(sources))


def drain_flights(inbox: Inbox) -> None:
    """Load all pending flights."""
    _drain_feed(inbox, "flights_raw", partial(append_arriving_flights, inbox.sources))


def drain_flights_as_of_arrival(inbox: Inbox) -> None:
    """Load pending flights using the lookup table versions valid when each flight was received."""

    def append_batch(warehouse: Warehouse, flights: DataFrame, load: Load) -> DataFrame:
        # Reopen the sources for each batch to pick up changes that land during the run.
        sources = Sources(warehouse.spark, inbox.sources.folder)
        periods = build_validity_periods(
            sources.dictionaries, sources.dictionary_changes
        )
        return append_flights(warehouse, flights, load, periods, as_of="received_at")

    _drain_feed(inbox, "flights_raw", append_batch)


def drain_tickets(inbox: Inbox) -> None:
    """Load pending tickets, joining each batch to the flights stored so far."""
    inbox.warehouse.size_buckets_for(inbox.sources)
    _drain_feed(inbox, "ticket_flights", append_tickets)


def drain_passes(inbox: Inbox) -> None:
    """Load pending boarding passes, joining each batch to the tickets and flights stored so far."""
    _drain_feed(inbox, "boarding_passes", append_passes)


def _drain_feed(
    inbox: Inbox,
    feed: str,
    append_fn: Callable[[Warehouse, DataFrame, Load], DataFrame],
) -> None:
    warehouse = inbox.warehouse

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        add_to_mart(warehouse, append_fn(warehouse, batch_df, load), load)

    if warehouse.mart.exists():
        attach_mart(warehouse)
    run_streams(warehouse, [build_layer_stream(inbox, feed, process_batch)])


def stream_flights_enriched(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Enrich new flights as they arrive and append them to the flights table."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    drain_flights(inbox)
    return warehouse.flights.read()


def stream_flights_changing_dictionaries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Enrich incoming flights from changing lookup tables without restating stored flights."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    drain_flights_as_of_arrival(inbox)
    return warehouse.flights.read()


def stream_tickets_wide(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join incoming tickets to flights and append them to the month-partitioned wide table."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights")
    drain_flights(inbox.in_bulk())
    drain_tickets(inbox)
    return warehouse.tickets_wide.read()


def stream_boardings_wide(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join incoming passes to tickets and append them to the month-partitioned wide table."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights", "boarding_passes")
    drain_flights(inbox.in_bulk())
    drain_tickets(inbox.in_bulk())
    drain_passes(inbox)
    return warehouse.boardings_wide.read()


def stream_flight_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the mart with each batch of flights, tickets or boarding passes."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights", "boarding_passes")
    attach_mart(warehouse)
    drain_flights(inbox)
    drain_tickets(inbox)
    drain_passes(inbox)
    return warehouse.metrics()


def stream_aircraft_rollup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    cutoff: date = ROLLUP_START,
) -> DataFrame:
    """Attach the daily aircraft rollup to a populated mart, then keep both in sync.

    If the warehouse has no tickets, those received before `cutoff` are bulk loaded first. The
    stream ingests the remaining rows of those files, and all rows of files that land later.
    """
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights", "boarding_passes")
    drain_flights(inbox.in_bulk())
    if not warehouse.tickets_wide.exists():
        refresh_tickets(warehouse, inbox.sources, warehouse.flights.read(), cutoff)
    attach_mart(warehouse)
    attach_rollup(warehouse)
    drain_tickets(inbox)
    drain_passes(inbox)
    return warehouse.rollup.read()


def stream_route_dashboard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the serving table of monthly route metrics and classes.

    A late-arriving row updates the month it belongs to. Routes whose revenue falls to 0 are removed.
    """
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights", "boarding_passes")
    drain_flights(inbox.in_bulk())
    attach_mart(warehouse)
    attach_dashboard(warehouse, inbox.sources.airports)
    drain_tickets(inbox)
    drain_passes(inbox)
    return warehouse.dashboard.read()
