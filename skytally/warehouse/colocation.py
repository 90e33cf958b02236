"""Shuffle-free joins between the co-bucketed raw tickets and boarding passes.

In a large warehouse, both tables are bucketed by flight ID range. The flight join then uses the
same buckets, so a load needs only one shuffle for both its raw and wide tables. A warehouse whose
initial load is small or skewed is bucketed by the composite flight and ticket key instead, which
distributes even the busiest flight across all buckets.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.operators.joins import aligned_lookup, colocated_lookup_join, union_all
from skytally.operators.ranges import RANGE_COLUMN
from skytally.plans.keys import LEG_KEY
from skytally.plans.wide import PASS_ORDER, widen_colocated_passes, widen_tickets
from skytally.sources import schemas
from skytally.sources.buckets import split_colocated
from skytally.sources.feeds import Sources
from skytally.sources.tables import Table
from skytally.warehouse.layout import Warehouse


def widen_stored_tickets(
    warehouse: Warehouse, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Apply `widen_tickets` to stored raw tickets, preserving any range bucketing."""
    raw = warehouse.raw_tickets
    splits = zip(split_colocated({raw: tickets}), (raw.runs(), None))
    return union_all(
        widen_tickets(sales, flights, ranges) for (sales,), ranges in splits
    )


def widen_stored_passes(
    warehouse: Warehouse,
    passes: DataFrame,
    flights: DataFrame,
    prune: Callable[[DataFrame], DataFrame] = lambda tickets: tickets,
) -> DataFrame:
    """Join stored raw passes to their flights and to the raw tickets filtered by `prune`."""
    raw = warehouse.raw_passes
    splits = _colocate_with_tickets(warehouse, passes)
    ranges = raw.runs() and raw.runs_filled_by(passes.count())
    wide = (
        widen_colocated_passes(scans, prune(sales), flights, ranges)
        for sales, scans in splits
    )
    return union_all(wide)


def match_stored_tickets_to_passes(warehouse: Warehouse) -> DataFrame:
    """Return every stored ticket row with its pass count and the seat on its latest pass."""
    splits = _colocate_with_tickets(warehouse, warehouse.raw_passes.read())
    matched = union_all(_with_latest_scan(sales, scans) for sales, scans in splits)
    pass_count = F.zeroifnull("passes").alias("passes")
    return matched.select(
        *schemas.SALE.names, pass_count, "last.boarding_no", "last.seat_no"
    )


def colocated_ticket_pass_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match tickets to boarding passes with a shuffle-free bucketed join.

    If either raw table is missing, both are first loaded from the sources into a directory
    separate from the warehouse layers. Subsequent runs are read-only.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def load_if_missing(table: Table) -> None:
        if not table.exists():
            table.size_for(max(sources.tickets.count(), sources.passes.count()))
            table.reload(sources.read(table.spec.name))

    if not (warehouse.raw_tickets.exists() and warehouse.raw_passes.exists()):
        warehouse = Warehouse(spark, (warehouse.location / "colocated").path)
        tables = (warehouse.raw_tickets, warehouse.raw_passes)
        run_concurrently(spark, *(partial(load_if_missing, table) for table in tables))
    return match_stored_tickets_to_passes(warehouse)


def _colocate_with_tickets(
    warehouse: Warehouse, passes: DataFrame
) -> list[list[DataFrame]]:
    tickets = warehouse.raw_tickets
    return split_colocated({tickets: tickets.read(), warehouse.raw_passes: passes})


def _with_latest_scan(tickets: DataFrame, passes: DataFrame) -> DataFrame:
    if RANGE_COLUMN not in tickets.columns:
        return aligned_lookup(tickets, _get_latest_scans(passes, LEG_KEY), LEG_KEY)
    keys = [*LEG_KEY, RANGE_COLUMN]
    return colocated_lookup_join(
        tickets, _get_latest_scans(passes, keys), keys, ["passes", "last"]
    )


def _get_latest_scans(passes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return passes.groupBy(*keys).agg(
        F.count("*").alias("passes"), F.max(F.struct(*PASS_ORDER)).alias("last")
    )
