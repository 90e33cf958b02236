"""Two small serving tables derived from the mart: the aircraft rollup and the route dashboard.

Their size depends on the date range and the dimension tables, not on traffic. Each load is applied
incrementally without reading the mart, so update cost does not grow with the warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.kpis import route_label
from skytally.plans.keys import ROLLUP_KEY, ROUTE_MONTH_KEY
from skytally.plans.mart import (
    fold,
    has_any_measure,
    roll_up,
    sum_measures,
    filter_valid_months,
)
from skytally.plans.routes import monthly_performance
from skytally.sources.schemas import TIMESTAMP
from skytally.sources.tables import Load, get_partition_months
from skytally.warehouse.layout import Warehouse


def attach_rollup(warehouse: Warehouse) -> None:
    """Build the rollup from the stored mart, unless it already exists."""
    if not warehouse.rollup.exists():
        _rebuild_rollup(warehouse)


def attach_dashboard(warehouse: Warehouse, airports: DataFrame) -> None:
    """Build the dashboard if it is missing. `airports` supplies city names if none are stored."""
    if not warehouse.airports.exists():
        warehouse.airports.replace(
            airports.withColumn("changed_at", F.lit(None).cast(TIMESTAMP))
        )
    if not warehouse.dashboard.exists():
        _rebuild_dashboard(warehouse)


def rebuild_summaries(warehouse: Warehouse) -> None:
    """Rebuild the existing summary tables from the full mart."""
    if warehouse.rollup.exists():
        _rebuild_rollup(warehouse)
    if warehouse.dashboard.exists():
        _rebuild_dashboard(warehouse)


def rename_dashboard_cities(warehouse: Warehouse) -> None:
    """Refresh the dashboard, if it exists, with city names from the current airports table."""
    if warehouse.dashboard.exists():
        totals = warehouse.route_totals.read()
        airports = warehouse.airports.read()
        warehouse.dashboard.replace(monthly_performance(totals, airports))


def add_to_summaries(warehouse: Warehouse, partial_rows: DataFrame, load: Load) -> None:
    """Apply the mart's newly stored partial rows to existing summaries, at most once per load."""
    deltas = partial_rows.where(has_any_measure())
    if warehouse.rollup.exists() and not warehouse.rollup.has(load):
        _add_to_rollup(warehouse, deltas, load)
    if warehouse.dashboard.exists() and not warehouse.dashboard.has(load):
        _add_to_dashboard(warehouse, deltas, load)


def _rebuild_rollup(warehouse: Warehouse) -> None:
    warehouse.rollup.reload(roll_up(warehouse.metrics()), warehouse.mart.loads())


def _add_to_rollup(warehouse: Warehouse, deltas: DataFrame, load: Load) -> None:
    def apply_deltas(stored: DataFrame) -> DataFrame:
        totals = roll_up(stored.unionByName(deltas.select(*stored.columns)))
        # Zero totals mean that a refund zeroed the day's mart rows, or that several rows net to
        # zero. The mart is read only in this rare case, to distinguish the two.
        zero_totals = totals.where(~has_any_measure())
        mart = fold(warehouse.mart.read(get_partition_months(zero_totals)))
        net_zero_totals = zero_totals.join(mart, list(ROLLUP_KEY), "semi")
        return totals.where(has_any_measure()).unionByName(net_zero_totals)

    warehouse.rollup.rewrite(apply_deltas, load=load)


def _rebuild_dashboard(warehouse: Warehouse) -> None:
    loads = warehouse.mart.loads()
    sums = sum_measures(filter_valid_months(warehouse.mart.read()), ROUTE_MONTH_KEY)
    totals = warehouse.route_totals.reload(sums, loads)
    warehouse.dashboard.reload(
        monthly_performance(totals, warehouse.airports.read()), loads
    )


def _add_to_dashboard(warehouse: Warehouse, deltas: DataFrame, load: Load) -> None:
    """Apply deltas to the unrounded route totals, then upsert or delete affected dashboard rows."""
    deltas = filter_valid_months(deltas)
    dashboard_key = ["departure_month", "route"]
    affected_keys = deltas.select(
        "departure_month", route_label().alias("route")
    ).distinct()

    def apply_deltas(stored: DataFrame) -> DataFrame:
        return sum_measures(
            stored.unionByName(deltas.select(*stored.columns)), ROUTE_MONTH_KEY
        )

    def upsert(dashboard: DataFrame) -> DataFrame:
        totals = warehouse.route_totals.read().withColumn("route", route_label())
        affected = totals.join(affected_keys, dashboard_key, "semi")
        unchanged = dashboard.join(affected_keys, dashboard_key, "anti")
        return unchanged.unionByName(
            monthly_performance(affected, warehouse.airports.read())
        )

    if not warehouse.route_totals.has(load):
        warehouse.route_totals.rewrite(apply_deltas, load=load)
    warehouse.dashboard.rewrite(upsert, load=load)
