"""Upsert status updates into the latest-status table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import DELIVERY_CUTOFF
from skytally.plans.keys import STATUS_KEY
from skytally.plans.statuses import (
    VERSION_ORDER,
    with_departure_date,
    newest_per_service,
)
from skytally.sources.feeds import Sources, received_before
from skytally.sources.tables import Load
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import MAX_LOADS_PER_MONTH


def append_statuses(warehouse: Warehouse, updates: DataFrame, load: Load) -> None:
    """Append the batch's latest rows as a merge-on-read upsert, so cost scales with batch size."""
    statuses = warehouse.statuses
    statuses.append(newest_per_service(updates), load)
    statuses.compact(MAX_LOADS_PER_MONTH, newest_per_service)


def upsert_statuses(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the updates, keeping the latest row for each key.

    Only the affected month partitions are rewritten. The operation is idempotent.
    """
    warehouse.statuses.merge(with_departure_date(updates), newest_per_service)


def merge_report(before: DataFrame, after: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged table with each key's `action` and `previous_status`."""
    join_keys = list(STATUS_KEY)
    stored = before.select(*join_keys, F.struct(*VERSION_ORDER).alias("stored"))
    update_keys = (
        with_departure_date(updates)
        .select(*join_keys, F.lit(True).alias("delivered"))
        .distinct()
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.struct(*VERSION_ORDER) > F.col("stored"), "updated")
        .when(F.col("delivered"), "stale")
        .otherwise("untouched")
    )
    joined = after.join(stored, join_keys, "left").join(update_keys, join_keys, "left")
    return joined.select(
        *after.columns,
        action.alias("action"),
        F.col("stored.status").alias("previous_status")
    )


def status_delivery_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Merge the statuses received on or after `cutoff` and report the merge action for each key.

    The action is 'inserted', 'updated', 'stale' (the update is no newer than the stored row) or
    'untouched'. If the status table does not exist, it is first built from the earlier rows.
    """
    status_log = Sources(spark, source_dir).statuses
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.statuses.exists():
        warehouse.statuses.replace(
            newest_per_service(status_log.where(received_before(cutoff)))
        )
    before = warehouse.current_statuses()
    updates = status_log.where(~received_before(cutoff))
    upsert_statuses(warehouse, updates)
    return merge_report(before, warehouse.current_statuses(), updates)
