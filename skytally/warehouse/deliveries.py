"""Incremental loads that propagate new rows through the raw and wide tables to the mart.

Batch deliveries and streams share these steps. Loads are idempotent: each table commits a named
load at most once, and the mart delta is computed from the stored wide rows. Rerunning a load
completes it if it was interrupted and is otherwise a no-op. If a wide load's row count differs from
its input's, the load is not committed and the job fails.

Rows are joined to the parent rows available at load time. A row with a late-arriving parent keeps
its default values until `skytally.warehouse.repair` or a full refresh corrects it.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.defaults import DELIVERY_CUTOFF, HISTORY_END
from skytally.functions.dates import utc_midnight
from skytally.operators.joins import union_all
from skytally.operators.keyed import last_per_key
from skytally.plans.flights import enrich_flights
from skytally.plans.mart import capacity_share, revenue_share, traffic_share
from skytally.plans.wide import widen_passes, widen_tickets
from skytally.reports.served import served_route_months
from skytally.sources.feeds import Delivery, Dictionaries, Sources, received_before
from skytally.sources.schemas import DOUBLE, INT, LONG, TEXT, require_schema, schema
from skytally.sources.tables import Load, Table, TableSpec
from skytally.warehouse.colocation import widen_stored_passes, widen_stored_tickets
from skytally.warehouse.layout import MEASURE_COLUMNS, Warehouse
from skytally.warehouse.mart import add_to_mart, attach_mart, is_load_propagated
from skytally.warehouse.parents import StoredParents
from skytally.warehouse.status_merge import append_statuses
from skytally.warehouse.summaries import attach_rollup, rename_dashboard_cities

SERVED_METRICS = TableSpec(
    "served_figures",
    schema(
        schema(
            delivery=INT, departure_month=INT, route=TEXT, dep_city=TEXT, arr_city=TEXT
        ),
        MEASURE_COLUMNS,
        schema(
            total_flights=LONG, otp=DOUBLE, avg_delay=DOUBLE, cancelled_flights=LONG
        ),
    ),
    ("departure_month", "route"),
)


def append_flights(
    warehouse: Warehouse,
    flights: DataFrame,
    load: Load,
    dictionaries: Dictionaries,
    as_of: str | None = None,
) -> DataFrame:
    """Append flights to the raw and enriched tables and return their mart delta."""
    wide = enrich_flights(flights, dictionaries, as_of)
    return capacity_share(
        _append(warehouse, "flights_raw", flights, wide, load, flights.count())
    )


def append_tickets(warehouse: Warehouse, tickets: DataFrame, load: Load) -> DataFrame:
    """Append tickets to the raw and wide tables and return their mart delta."""
    parents = StoredParents(warehouse, tickets)
    flights = parents.flights()
    row_count = parents.child_rows
    if warehouse.raw_tickets.runs_filled_by(row_count):
        stored = warehouse.raw_tickets.append(tickets, load, row_count)
        wide = widen_stored_tickets(warehouse, stored, flights)
        return revenue_share(warehouse.tickets_wide.append(wide, load, row_count))
    wide = widen_tickets(tickets, flights, parents.ranges(flights))
    return revenue_share(
        _append(warehouse, "ticket_flights", tickets, wide, load, row_count)
    )


def append_passes(warehouse: Warehouse, passes: DataFrame, load: Load) -> DataFrame:
    """Append boarding passes to the raw and wide tables and return their mart delta.

    A small batch reads only the tickets for its flights' departure dates. A large batch uses the
    bulk path to avoid reshuffling most of the stored tickets.
    """
    parents = StoredParents(warehouse, passes)
    if parents.is_large_load:
        return _append_colocated_passes(warehouse, passes, load, parents)
    tickets = parents.tickets()
    flights = parents.flights()
    wide = widen_passes(passes, tickets, flights, parents.ranges(tickets, flights))
    stored = _append(
        warehouse, "boarding_passes", passes, wide, load, parents.child_rows
    )
    return traffic_share(stored)


def append_passes_in_bulk(
    warehouse: Warehouse, passes: DataFrame, load: Load
) -> DataFrame:
    """Like `append_passes`, but always use a bucketed join to avoid shuffling the tickets."""
    return _append_colocated_passes(
        warehouse, passes, load, StoredParents(warehouse, passes)
    )


def append_delivery(
    warehouse: Warehouse, name: str, delivery: Delivery, dictionaries: Dictionaries
) -> None:
    """Append flights, tickets and passes in order, once per `name` between full refreshes.

    All three mart deltas are committed atomically, so reports never see capacity without revenue.
    """
    load = _make_delivery_load(name)
    for raw_table, df in zip(warehouse.raw.values(), vars(delivery).values()):
        require_schema(raw_table.spec.name, df.schema, raw_table.spec.schema)
    attach_mart(warehouse)
    if not is_load_propagated(warehouse, load):
        deltas = [
            append_flights(warehouse, delivery.flights, load, dictionaries),
            append_tickets(warehouse, delivery.tickets, load),
            append_passes_in_bulk(warehouse, delivery.passes, load),
        ]
        add_to_mart(warehouse, union_all(deltas), load)


def deliver(
    warehouse: Warehouse,
    name: str,
    sources: Sources,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Load the sources into every layer, optionally limited to arrivals in [`since`, `before`).

    Stored dictionaries are updated first so that the changes apply to this delivery's flights.
    The status and changelog tables are optional, as is any dictionary that is already stored.
    """

    def in_date_range(column: str) -> Column:
        is_new = F.col(column) >= utc_midnight(since) if since else F.lit(True)
        return is_new & (F.col(column) < utc_midnight(before)) if before else is_new

    def apply_changes(dictionary: Table, changelog: str) -> None:
        read = sources.read_or_empty if dictionary.exists() else sources.read
        changes = sources.read_or_empty(changelog).where(in_date_range("changed_at"))
        _update_dictionary(dictionary, read(dictionary.spec.name), changes)

    load = _make_delivery_load(name)
    feeds = sources.delivery.where(in_date_range("received_at"))
    statuses = sources.read_or_empty("flight_statuses").where(
        in_date_range("received_at")
    )
    warehouse.size_buckets_for(sources)
    attach_mart(warehouse)
    if not is_load_propagated(warehouse, load):
        run_concurrently(
            warehouse.spark,
            partial(apply_changes, warehouse.airports, "airport_changes"),
            partial(apply_changes, warehouse.aircrafts, "aircraft_changes"),
        )
        rename_dashboard_cities(warehouse)
        append_statuses(warehouse, statuses, load)
        append_delivery(warehouse, name, feeds, warehouse.dictionaries(sources))
    attach_rollup(warehouse)


def load_delivery(
    spark: SparkSession, source_dir: str, warehouse_dir: str, name: str
) -> DataFrame:
    """Load dictionary changes and new feed rows at most once per `name`, and return the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliver(warehouse, name, Sources(spark, source_dir))
    return warehouse.metrics()


def incremental_batch_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Load the rows received before `cutoff`, then append the rest, and return the mart."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    is_before = received_before(cutoff)
    dictionaries = warehouse.dictionaries(sources)
    warehouse.size_buckets_for(sources)
    for name, predicate in (
        (f"before-{cutoff}", is_before),
        (f"since-{cutoff}", ~is_before),
    ):
        append_delivery(
            warehouse, name, sources.delivery.where(predicate), dictionaries
        )
    return warehouse.metrics()


def delivery_to_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: date = HISTORY_END,
    second_cutoff: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Load the sources as three deliveries and snapshot the monthly route metrics after each."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    served = warehouse.table(SERVED_METRICS)
    cutoffs = sorted([first_cutoff, second_cutoff])
    for number, (since, before) in enumerate(
        zip([None, *cutoffs], [*cutoffs, None]), start=1
    ):
        name = f"{since or 'start'}-to-{before or 'end'}"
        if not served.has(_make_delivery_load(name)):
            deliver(warehouse, name, sources, since, before)
            metrics = served_route_months(spark, warehouse.location.path)
            served.append(
                metrics.withColumn("delivery", F.lit(number)), _make_delivery_load(name)
            )
    return served.read()


def _make_delivery_load(name: str) -> Load:
    return Load(f"delivery/{name}")


def _append(
    warehouse: Warehouse,
    feed: str,
    raw: DataFrame,
    wide: DataFrame,
    load: Load,
    row_count: int,
) -> DataFrame:
    _, stored = run_concurrently(
        warehouse.spark,
        partial(warehouse.raw[feed].append, raw, load, row_count),
        partial(warehouse.layers[feed].append, wide, load, row_count),
    )
    return stored


def _append_colocated_passes(
    warehouse: Warehouse, passes: DataFrame, load: Load, parents: StoredParents
) -> DataFrame:
    stored = warehouse.raw_passes.append(passes, load, parents.child_rows)
    wide = widen_stored_passes(
        warehouse, stored, parents.flights(), parents.of_these_flights
    )
    return traffic_share(
        warehouse.boardings_wide.append(wide, load, parents.child_rows)
    )


def _update_dictionary(dictionary: Table, base: DataFrame, changes: DataFrame) -> None:
    """Upsert the latest change per code, falling back to its most recently delivered base row."""
    version = dictionary.version()
    stored = dictionary.read()
    candidates = union_all([stored, changes, base.withColumn("delivered", F.lit(True))])
    latest = last_per_key(candidates, stored.columns[:1], ["changed_at", "delivered"])
    if not version or not latest.drop("delivered").subtract(stored).isEmpty():
        dictionary.replace(latest, if_version=version)
