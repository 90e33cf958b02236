"""Small-file compaction for the warehouse layers and the tables owned by streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.statuses import newest_per_service
from skytally.streaming import boarding, statuses, tickets
from skytally.warehouse.layout import Warehouse

_CHANGELOGS = (
    boarding.LEG_MATCHES,
    boarding.BOARDING_SESSIONS,
    statuses.STATUS_CHANGES,
    tickets.SALES_WINDOWS,
    tickets.OVERSALE_ALERTS,
)
_HISTORY_TABLES = (boarding.GATE_SCANS, tickets.SEAT_CLAIMS, tickets.DISTINCT_SALES)


def warehouse_housekeeping(
    spark: SparkSession, warehouse_dir: str, max_loads: int = 8
) -> DataFrame:
    """Compact small files, drop superseded rows, and list the directories that can be deleted."""
    warehouse = Warehouse(spark, warehouse_dir)
    history_tables = [warehouse.table(spec) for spec in _HISTORY_TABLES]
    layers = (warehouse.flights, warehouse.tickets_wide, warehouse.boardings_wide)
    for table in (*warehouse.raw.values(), *layers, *history_tables):
        table.compact(max_loads)
    warehouse.statuses.compact(max_loads, newest_per_service)
    warehouse.table(tickets.CLAIM_COUNTS).compact(max_loads, tickets.sum_claims)
    for changelog in _CHANGELOGS:
        changelog.compact(warehouse, max_loads)

    count_tables = map(
        warehouse.table, (tickets.CLAIM_COUNTS, statuses.AIRPORT_PUNCTUALITY)
    )
    changelog_tables = (changelog.table(warehouse) for changelog in _CHANGELOGS)
    tables = (*warehouse.tables(), *history_tables, *count_tables, *changelog_tables)
    unused = [
        (table.spec.name, folder)
        for table in tables
        for folder in table.unused_folders()
    ]
    return spark.createDataFrame(unused, "table_name string, unused_folder string")
