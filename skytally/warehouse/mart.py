"""Keep the mart and its summaries in sync with the wide tables.

The mart, rollup and dashboard are optional. Attaching one backfills it from stored data, after
which every load updates it incrementally.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.errors import MissingTableError, ReconciliationError
from skytally.operators.joins import union_all
from skytally.plans.mart import capacity_share, fold, revenue_share, traffic_share
from skytally.sources.tables import Load
from skytally.warehouse.bulk import bulk_load_of
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.summaries import add_to_summaries, rebuild_summaries

# Months with more loads than this are compacted, limiting the partial rows summed at read time.
MAX_LOADS_PER_MONTH = 32

# Marks a mart built directly from the sources rather than from the stored layers.
SOURCES_LOAD = Load("sources")


def attach_mart(warehouse: Warehouse) -> None:
    """Ensure that the mart exists and is in sync with the stored layers.

    The mart is rebuilt if an upstream layer was reloaded, for example by an interrupted refresh.
    """
    layers = (warehouse.flights, warehouse.tickets_wide, warehouse.boardings_wide)
    built_from_sources = warehouse.mart.has(SOURCES_LOAD)
    if built_from_sources and not all(layer.exists() for layer in layers):
        raise MissingTableError(
            "the mart has no wide tables to add to; run a full refresh first"
        )
    bulk_loads = filter(None, map(bulk_load_of, layers))
    in_sync = all(is_load_propagated(warehouse, load) for load in bulk_loads)
    if built_from_sources or not in_sync or not warehouse.mart.exists():
        rebuild_mart(warehouse)


def rebuild_mart(warehouse: Warehouse) -> None:
    """Rebuild the mart from the stored flights and wide tables, marking their loads as applied."""
    builders = {
        warehouse.flights: capacity_share,
        warehouse.tickets_wide: revenue_share,
        warehouse.boardings_wide: traffic_share,
    }
    mart = fold(
        union_all(build_delta(table.read()) for table, build_delta in builders.items())
    )
    replace_mart(
        warehouse, mart, loads=[load for table in builders for load in table.loads()]
    )


def replace_mart(
    warehouse: Warehouse, df: DataFrame, loads: Iterable[Load] = (SOURCES_LOAD,)
) -> None:
    """Overwrite the mart, reset its load history to `loads`, and rebuild its summaries."""
    warehouse.mart.reload(df, loads)
    rebuild_summaries(warehouse)


def require_matching_totals(mart: DataFrame, baseline: DataFrame) -> None:
    """Raise `ReconciliationError` if the `revenue` or `boarded_count` totals differ."""
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("revenue", "boarded_count")
    ]
    actual, expected = (df.agg(*totals).first().asDict() for df in (mart, baseline))
    if actual != expected:
        raise ReconciliationError(f"the mart would hold {actual} instead of {expected}")


def is_load_propagated(warehouse: Warehouse, load: Load) -> bool:
    """Return whether a load has been applied to the mart and every attached summary."""
    summaries = (
        table for table in (warehouse.rollup, warehouse.dashboard) if table.exists()
    )
    return all(table.has(load) for table in (warehouse.mart, *summaries))


def add_to_mart(warehouse: Warehouse, partial_rows: DataFrame, load: Load) -> None:
    """Idempotently apply a load's delta to the mart and its summaries, if the mart exists."""
    mart = warehouse.mart
    if not mart.exists() or is_load_propagated(warehouse, load):
        return
    add_to_summaries(warehouse, mart.append(partial_rows, load), load)
    if months_to_compact := mart.months_with_more_loads_than(MAX_LOADS_PER_MONTH):
        mart.rewrite(fold, months_to_compact)
