"""Roll back a bad ticket load from every layer without a rebuild.

The wide rows to delete are first copied to a journal. After they are deleted from the wide table,
the journal determines what to subtract from the mart and which boarding passes to repair. A
rollback interrupted between these steps is completed by the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import BAD_LOAD_WINDOW
from skytally.functions.dates import DateWindow
from skytally.functions.kpis import to_money
from skytally.operators.ranges import as_stored
from skytally.plans.keys import MART_KEY
from skytally.plans.mart import revenue_share
from skytally.sources.feeds import Sources
from skytally.sources.tables import Load, TableSpec, get_partition_months
from skytally.warehouse.layout import TICKETS_WIDE, Warehouse
from skytally.warehouse.mart import add_to_mart, attach_mart
from skytally.warehouse.refresh import refresh_wide_layers
from skytally.warehouse.repair import repair_passes
from skytally.warehouse.summaries import attach_rollup

WITHDRAWN_TICKETS = TableSpec("withdrawn_tickets", TICKETS_WIDE.schema)

_WRITER = "rollback"


def withdraw_tickets(warehouse: Warehouse, received: DateWindow) -> None:
    """Delete ticket rows received in a window. Passes are kept and use the remaining fares."""
    wide_table = warehouse.tickets_wide
    in_window = received.holds_instant("received_at")
    _propagate_withdrawal(warehouse)
    warehouse.raw_tickets.withdraw(in_window)
    if months := get_partition_months(wide_table.read().where(in_window)):
        version = wide_table.version()
        stored = wide_table.read(months)
        warehouse.table(WITHDRAWN_TICKETS).replace(stored.where(in_window))
        with as_stored(stored.where(~in_window), stored.count()) as remaining_rows:
            wide_table.replace(
                remaining_rows, months, [Load(_WRITER, version)], if_version=version
            )
        _propagate_withdrawal(warehouse)


def diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare aggregated marts; return new measures and deltas where revenue or boardings differ."""
    old_measures = before.selectExpr(
        *MART_KEY, "revenue AS old_revenue", "boarded_count AS old_count"
    )
    changes = (
        after.join(old_measures, list(MART_KEY), "full")
        .fillna(0)
        .select(
            *MART_KEY,
            "revenue",
            "boarded_count",
            "rpk",
            to_money(F.col("revenue") - F.col("old_revenue")).alias("revenue_change"),
            (F.col("boarded_count") - F.col("old_count")).alias("boarded_change"),
        )
    )
    return changes.where("revenue_change != 0 OR boarded_change != 0")


def load_rollback(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    received: DateWindow = BAD_LOAD_WINDOW,
) -> DataFrame:
    """Roll back the tickets received in a window from all layers; return the changed mart rows.

    If the mart does not exist, the warehouse is first loaded from the sources.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.mart.exists():
        refresh_wide_layers(warehouse, Sources(spark, source_dir))
    attach_mart(warehouse)
    attach_rollup(warehouse)
    before = warehouse.metrics()
    withdraw_tickets(warehouse, received)
    return diff_marts(before, warehouse.metrics())


def _propagate_withdrawal(warehouse: Warehouse) -> None:
    """Apply the latest ticket rollback to the boarding passes and then to the mart."""
    if load := warehouse.tickets_wide.last_load(_WRITER):
        withdrawn = warehouse.table(WITHDRAWN_TICKETS).read()
        if not warehouse.mart.has(load):
            repair_passes(warehouse, withdrawn)
        reversals = withdrawn.withColumn("amount", -F.col("amount"))
        add_to_mart(warehouse, revenue_share(reversals), load)
