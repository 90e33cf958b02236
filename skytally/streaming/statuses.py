"""Streaming jobs for flight status updates, which may arrive late or out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import minutes_between
from skytally.functions.kpis import safe_divide
from skytally.functions.punctuality import is_cancelled, is_late, is_on_time
from skytally.operators.joins import KeyFilter, union_all
from skytally.plans.flights import build_timetable
from skytally.plans.keys import FLIGHT_KEY
from skytally.plans.statuses import VERSION_ORDER, get_latest_status_per_flight
from skytally.sources import schemas
from skytally.sources.schemas import DATE, TIMESTAMP, LONG, TEXT, schema
from skytally.sources.tables import Load, TableSpec
from skytally.streaming.changelog import Changelog
from skytally.streaming.inbox import DEFAULT_BATCHES, open_inbox
from skytally.streaming.pipeline import drain_flights, build_layer_stream
from skytally.streaming.runner import drain, run_streams
from skytally.warehouse.layout import Warehouse
from skytally.warehouse.mart import MAX_LOADS_PER_MONTH
from skytally.warehouse.status_merge import append_statuses

_AIRPORT_DAY_KEY = ("departure_airport", "departure_date")
_COUNT_COLUMNS = ("total_flights", "on_time", "late", "cancelled_flights")

# Stores partial counts that must be summed on read.
AIRPORT_PUNCTUALITY = TableSpec(
    "airport_punctuality",
    schema(
        departure_airport=TEXT,
        departure_date=DATE,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
    ),
    _AIRPORT_DAY_KEY,
    by_month=True,
)
STATUS_CHANGES = Changelog(
    "status_changes",
    FLIGHT_KEY,
    schema(schemas.STATUSES, previous_status=TEXT, previous_departure=TIMESTAMP),
)


def count_new_flights(warehouse: Warehouse) -> None:
    """Update the counts for flights stored since the last run, using their current status.

    Fall back to a full recompute if the flights table was rewritten or a status batch was only
    partially applied.
    """
    counts_table = warehouse.table(AIRPORT_PUNCTUALITY)
    flights = warehouse.flights
    load = Load("flights", flights.version())
    status_loads = STATUS_CHANGES.table(warehouse).loads()
    if counts_table.has(load):
        return

    def count_flights(df: DataFrame, statuses: DataFrame, sign: int) -> DataFrame:
        statuses = statuses.select(*FLIGHT_KEY, "status", "actual_departure")
        df = build_timetable(df).join(statuses, "flight_id", "left")
        return _counts(df.withColumn("sign", F.lit(sign)))

    last_load = counts_table.last_load(load.writer)
    if (
        last_load
        and all(map(counts_table.has, status_loads))
        and (split := flights.split_at(last_load.batch))
    ):
        previous_df = split[0]
        flight_filter = KeyFilter(split[1], "flight_id")
        statuses = STATUS_CHANGES.current(warehouse, flight_filter)
        deltas = [
            count_flights(flight_filter(flights.read()), statuses, 1),
            count_flights(flight_filter(previous_df), statuses, -1),
        ]
        counts_table.append(_sum_counts(union_all(deltas)), load)
    else:
        statuses = STATUS_CHANGES.current(warehouse)
        counts_table.replace(
            count_flights(flights.read(), statuses, 1), loads=[load, *status_loads]
        )


def count_status_changes(warehouse: Warehouse, updates: DataFrame, load: Load) -> None:
    """For each flight with a newer status, retract its previous counts and add the new ones."""
    flight_filter = KeyFilter(updates, "flight_id")
    version = F.struct(*VERSION_ORDER)
    current_statuses = STATUS_CHANGES.current(warehouse, flight_filter)
    newer_statuses = (
        get_latest_status_per_flight(updates)
        .join(
            current_statuses.select(*FLIGHT_KEY, version.alias("old")),
            "flight_id",
            "left",
        )
        .where(F.col("old").isNull() | (version > F.col("old")))
        .withColumn("previous_status", F.col("old.status"))
        .withColumn("previous_departure", F.col("old.actual_departure"))
    )
    delta_expr = F.stack(
        F.lit(2),
        *(F.lit(1), "status", "actual_departure"),
        *(F.lit(-1), "previous_status", "previous_departure"),
    ).alias("sign", "status", "actual_departure")
    deltas = STATUS_CHANGES.upsert(warehouse, newer_statuses, load).select(
        *FLIGHT_KEY, delta_expr
    )
    enriched_df = deltas.join(
        build_timetable(flight_filter(warehouse.flights.read())), "flight_id"
    )
    counts_table = warehouse.table(AIRPORT_PUNCTUALITY)
    counts_table.append(_counts(enriched_df), load)
    counts_table.compact(MAX_LOADS_PER_MONTH, _sum_counts)


def stream_status_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert status updates to maintain the latest status per flight number and day."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    run_streams(
        warehouse,
        [
            build_layer_stream(
                inbox, "flight_statuses", partial(append_statuses, warehouse)
            )
        ],
    )
    return warehouse.current_statuses()


def stream_airport_punctuality(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain running counts of on-time, late and cancelled flights per airport and day."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "flight_statuses")
    drain_flights(inbox.in_bulk())
    count_new_flights(warehouse)
    updates = inbox.stream("flight_statuses")
    drain(
        updates,
        warehouse,
        AIRPORT_PUNCTUALITY.name,
        partial(count_status_changes, warehouse),
    )
    STATUS_CHANGES.compact(warehouse)
    counts = _sum_counts(warehouse.table(AIRPORT_PUNCTUALITY).read()).where(
        "total_flights > 0"
    )
    return counts.withColumn("otp", safe_divide("on_time", "total_flights"))


def _counts(flights: DataFrame) -> DataFrame:
    """Compute punctuality counts per airport and day, weighting each flight row by its `sign`."""
    delay = minutes_between("scheduled_departure", "actual_departure")
    conditions = (F.lit(True), is_on_time(), is_late(), is_cancelled())
    weights = {
        name: F.when(condition, F.col("sign")).otherwise(0)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    }
    return _sum_counts(
        flights.withColumn("departure_delay", delay).withColumns(weights)
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_AIRPORT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
