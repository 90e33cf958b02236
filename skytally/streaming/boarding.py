"""Streaming jobs that track boarding outcomes and boarding duration from gate scans."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.dates import to_micros, time_slot
from skytally.operators.joins import KeyFilter, lookup_join, union_all
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.sources.schemas import TIMESTAMP, LEG_EVENT, LONG, TEXT, schema
from skytally.sources.tables import Load, TableSpec
from skytally.streaming.changelog import Changelog
from skytally.streaming.inbox import DEFAULT_BATCHES, open_inbox
from skytally.streaming.runner import drain, drain_updates
from skytally.warehouse.layout import Warehouse

LEG_MATCHES = Changelog(
    "leg_matches",
    LEG_KEY,
    schema(
        flight_id=LONG,
        ticket_no=LONG,
        sold_at=TIMESTAMP,
        scanned_at=TIMESTAMP,
        outcome=TEXT,
    ),
)
GATE_SCANS = TableSpec("gate_scans", LEG_EVENT, FLIGHT_KEY)
BOARDING_SESSIONS = Changelog(
    "boarding_sessions",
    FLIGHT_KEY,
    schema(
        flight_id=LONG,
        first_scan=TIMESTAMP,
        last_scan=TIMESTAMP,
        scans=LONG,
        passengers=LONG,
    ),
)

# A session ends when the gap between a flight's consecutive scans exceeds this duration.
SESSION_GAP = timedelta(minutes=10)


def match_legs(tickets: DataFrame, passes: DataFrame) -> DataFrame:
    """Return the first sale time, first scan time and outcome per flight and ticket in either feed.

    A stream-stream outer join would require a watermark and could not retract rows. Aggregating
    the union of both feeds lets an unmatched row be updated when its match arrives.
    """
    sales = tickets.select(*LEG_KEY, F.col("received_at").alias("sold_at"))
    scans = passes.select(*LEG_KEY, F.col("received_at").alias("scanned_at"))
    min_times = (F.min(name).alias(name) for name in ("sold_at", "scanned_at"))
    outcome = (
        F.when(F.col("sold_at").isNull(), "no_ticket")
        .when(F.col("scanned_at").isNull(), "not_boarded")
        .otherwise("boarded")
    )
    return (
        union_all([sales, scans])
        .groupBy(*LEG_KEY)
        .agg(*min_times)
        .withColumn("outcome", outcome)
    )


def sessionize_scans(scans: DataFrame) -> DataFrame:
    """Group each flight's scans into sessions.

    Scans are bucketed into time slots of length `SESSION_GAP`. Scans in the same slot always share
    a session, so the window only sorts a flight's slots rather than its individual scans.
    """
    slotted_scans = scans.withColumn("slot", time_slot("received_at", SESSION_GAP))
    bounds = [
        F.min("received_at").alias("first_scan"),
        F.max("received_at").alias("last_scan"),
    ]
    slot_window = Window.partitionBy(*FLIGHT_KEY).orderBy("slot")
    gap_micros = F.unix_micros("first_scan") - F.unix_micros(
        F.lag("last_scan").over(slot_window)
    )
    slot_sessions = (
        slotted_scans.groupBy(*FLIGHT_KEY, "slot")
        .agg(*bounds)
        .withColumn("after_gap", gap_micros > to_micros(SESSION_GAP))
        .select(
            *FLIGHT_KEY,
            "slot",
            F.count_if("after_gap").over(slot_window).alias("session")
        )
    )
    return (
        lookup_join(slotted_scans, slot_sessions, [*FLIGHT_KEY, "slot"], "inner")
        .groupBy(*FLIGHT_KEY, "session")
        .agg(
            *bounds,
            F.count("*").alias("scans"),
            F.count_distinct("ticket_no").alias("passengers")
        )
        .drop("session")
    )


def update_sessions(warehouse: Warehouse, passes: DataFrame, load: Load) -> None:
    """Append a batch's scans and recompute its flights' sessions, which late scans may merge."""
    scans_table = warehouse.table(GATE_SCANS)
    flight_filter = KeyFilter(scans_table.append(passes, load), "flight_id")
    BOARDING_SESSIONS.upsert(
        warehouse, sessionize_scans(flight_filter(scans_table.read())), load
    )


def stream_ticket_pass_match(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Match the ticket and boarding pass streams, regardless of arrival order."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("ticket_flights", "boarding_passes")
    matches = match_legs(
        inbox.stream("ticket_flights"), inbox.stream("boarding_passes")
    )
    drain_updates(matches, warehouse, LEG_MATCHES.table(warehouse))
    LEG_MATCHES.compact(warehouse)
    return LEG_MATCHES.current(warehouse)


def stream_boarding_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize each flight's gate scans to measure boarding duration and reveal late uploads."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    scans = inbox.stream("boarding_passes")
    drain(scans, warehouse, BOARDING_SESSIONS.name, partial(update_sessions, warehouse))
    BOARDING_SESSIONS.compact(warehouse)
    return BOARDING_SESSIONS.current(warehouse)
