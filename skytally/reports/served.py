"""Reports served from a loaded warehouse, avoiding slow scans of tickets and boarding passes.

Cities come from the warehouse airports table, falling back to the source directory if no airports
are stored.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.defaults import PUNCTUALITY_WINDOW, REPORT_WINDOW
from skytally.errors import MissingTableError
from skytally.functions.dates import DateWindow
from skytally.functions.kpis import KpiTargets
from skytally.plans.routes import (
    monthly_route_report,
    performance_report,
    punctuality_report,
    scorecard_report,
)
from skytally.sources.feeds import Sources
from skytally.sources.tables import Table
from skytally.warehouse.layout import Warehouse, read_window, read_dictionary_or_source


def served_performance(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    window: DateWindow = REPORT_WINDOW,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Build the route performance report from the stored mart."""
    warehouse, airports = _open(spark, source_dir, warehouse_dir)
    mart = read_window(_require_loaded(warehouse.mart), window)
    return performance_report(mart, airports, window, targets)


def served_punctuality(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    window: DateWindow = PUNCTUALITY_WINDOW,
    status: str | None = None,
) -> DataFrame:
    """Build the route punctuality report from the stored flights and statuses."""
    warehouse, airports = _open(spark, source_dir, warehouse_dir)
    flights, statuses = _read_flights_and_statuses(warehouse)
    return punctuality_report(flights, statuses, airports, window, status)


def served_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    window: DateWindow = REPORT_WINDOW,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Build the route scorecard from the stored flights, statuses and mart."""
    warehouse, airports = _open(spark, source_dir, warehouse_dir)
    flights, statuses = _read_flights_and_statuses(warehouse)
    mart = read_window(_require_loaded(warehouse.mart), window)
    return scorecard_report(flights, statuses, mart, airports, window, targets)


def served_aircraft_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report revenue per day and aircraft model, reading only the stored rollup."""
    rollup = _require_loaded(Warehouse(spark, warehouse_dir).rollup).read()
    return rollup.select("departure_date", "aircraft_code", "revenue")


def served_route_months(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report capacity, sales and punctuality per month and route, reading only warehouse tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    mart = _require_loaded(warehouse.mart).read()
    airports = _require_loaded(warehouse.airports).read()
    return monthly_route_report(*_read_flights_and_statuses(warehouse), mart, airports)


def _open(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse, read_dictionary_or_source(
        warehouse.airports, Sources(spark, source_dir)
    )


def _read_flights_and_statuses(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    _require_loaded(warehouse.statuses)
    return _require_loaded(warehouse.flights).read(), warehouse.current_statuses()


def _require_loaded(table: Table) -> Table:
    """Return `table`, or raise if it was never loaded, to avoid silently producing an empty report."""
    if not table.exists():
        raise MissingTableError(f"nothing was loaded into {table.location.path}")
    return table
