"""Streaming jobs for ticket sales: windowed totals, deduplication and oversale alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.kpis import to_money
from skytally.operators.joins import KeyFilter, lookup_join
from skytally.operators.quantiles import GROUP_SIZE_COLUMN, values_at_ranks
from skytally.plans.dictionaries import with_aircraft
from skytally.plans.flights import build_timetable
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.sources.schemas import (
    TIMESTAMP,
    INT,
    LEG_EVENT,
    LONG,
    MONEY,
    SALE,
    TEXT,
    schema,
)
from skytally.sources.scratch import materialize
from skytally.sources.tables import Load, TableSpec
from skytally.streaming.changelog import Changelog
from skytally.streaming.inbox import DEFAULT_BATCHES, open_inbox
from skytally.streaming.pipeline import drain_flights
from skytally.streaming.runner import BATCH, drain, drain_updates
from skytally.warehouse.layout import Warehouse, read_dictionary_or_source

SALES_WINDOWS = Changelog(
    "sales_windows",
    ("window_start", "flight_no"),
    schema(
        window_start=TIMESTAMP,
        flight_no=TEXT,
        ticket_rows=LONG,
        refund_rows=LONG,
        revenue=MONEY,
    ),
)
DISTINCT_SALES = TableSpec("distinct_sales", SALE)
SEAT_CLAIMS = TableSpec("seat_claims", LEG_EVENT, FLIGHT_KEY)
CLAIM_COUNTS = TableSpec(
    "claim_counts", schema(flight_id=LONG, claims=LONG), FLIGHT_KEY
)
# A row with a null `oversold_at` is a tombstone that clears the flight's alert.
OVERSALE_ALERTS = Changelog(
    "oversale_alerts",
    FLIGHT_KEY,
    schema(flight_id=LONG, capacity=INT, sold=LONG, oversold_at=TIMESTAMP),
)


def aggregate_weekly_sales(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket rows, refunds and revenue per flight number over sliding windows.

    A seven-day window starts at each UTC midnight.
    """
    windows = tickets.groupBy(F.window("received_at", "7 days", "1 day"), "flight_no")
    totals = windows.agg(
        F.count("*").alias("ticket_rows"),
        F.count_if(F.col("amount") < 0).alias("refund_rows"),
        to_money(F.sum("amount")).alias("revenue"),
    )
    return totals.withColumn("window_start", F.col("window.start")).drop("window")


def deduplicate_sales_stream(tickets: DataFrame) -> DataFrame:
    """Emit each sale only in the first batch that contains it. Requires update output mode.

    `dropDuplicates` would shuffle every duplicate of a sale to one task, whereas an aggregation
    combines them before the shuffle. `current_timestamp` is constant within a batch, so a sale is
    new if its minimum and maximum batch timestamps are equal.
    """
    grouped_sales = tickets.withColumn("batch_time", F.current_timestamp()).groupBy(
        *SALE.names
    )
    flagged_sales = grouped_sales.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_sales.where("is_new").drop("is_new")


def sum_claims(counts: DataFrame) -> DataFrame:
    """Sum partial seat claim counts into one row per flight."""
    return counts.groupBy(*FLIGHT_KEY).agg(F.sum("claims").alias("claims"))


def raise_alerts(
    warehouse: Warehouse, aircrafts: DataFrame, tickets: DataFrame, load: Load
) -> None:
    """Append a batch's seat claims and upsert an alert for each oversold flight in the batch."""
    counts = sum_claims(tickets.withColumn("claims", F.lit(1)))
    _, stored_counts = run_concurrently(
        warehouse.spark,
        partial(warehouse.table(SEAT_CLAIMS).append, tickets, load),
        partial(warehouse.table(CLAIM_COUNTS).append, counts, load),
    )
    alerts = _get_alerts_for_flights(
        warehouse, aircrafts, KeyFilter(stored_counts, "flight_id")
    )
    OVERSALE_ALERTS.upsert(warehouse, alerts, load)


def check_new_flights_for_oversales(warehouse: Warehouse, aircrafts: DataFrame) -> None:
    """Update alerts for flights stored since the last run, which may arrive after their tickets."""
    alerts_table = OVERSALE_ALERTS.table(warehouse)
    load = Load("flights", warehouse.flights.version())
    if alerts_table.has(load):
        return
    alerts = alerts_table.read().drop(BATCH).limit(0)
    if warehouse.table(CLAIM_COUNTS).exists():
        last_load = alerts_table.last_load(load.writer)
        split = warehouse.flights.split_at(last_load.batch if last_load else 0)
        flight_filter = KeyFilter(
            split[1] if split else warehouse.table(CLAIM_COUNTS).read(), "flight_id"
        )
        alerted_ids = OVERSALE_ALERTS.current(warehouse, flight_filter.exactly).select(
            *FLIGHT_KEY
        )
        alerts = alerted_ids.join(
            _get_alerts_for_flights(warehouse, aircrafts, flight_filter),
            "flight_id",
            "full",
        )
    OVERSALE_ALERTS.upsert(warehouse, alerts, load)


def _get_alerts_for_flights(
    warehouse: Warehouse, aircrafts: DataFrame, flight_filter: KeyFilter
) -> DataFrame:
    """Return oversale alerts for the flights selected by `flight_filter`.

    Individual claims are read only for flights whose claim count exceeds capacity.
    """
    flights = build_timetable(flight_filter(warehouse.flights.read()))
    capacities = with_aircraft(flights, aircrafts, "capacity").where(
        F.col("capacity") > 0
    )
    counts = sum_claims(flight_filter.exactly(warehouse.table(CLAIM_COUNTS).read()))
    candidates = counts.join(capacities, "flight_id").where(
        F.col("claims") > F.col("capacity")
    )
    candidates = materialize(candidates.select(*FLIGHT_KEY, "capacity"))
    claims = KeyFilter(candidates, "flight_id")(warehouse.table(SEAT_CLAIMS).read())
    return _build_oversale_alerts(claims, candidates).where(
        F.col("sold") > F.col("capacity")
    )


def _build_oversale_alerts(claims: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate flight's distinct ticket count and when it first exceeded capacity."""
    claims_by_leg = lookup_join(claims, candidates, FLIGHT_KEY, "inner").groupBy(
        *LEG_KEY, "capacity"
    )
    first_claims = claims_by_leg.agg(F.min("received_at").alias("taken_at"))
    counts_by_time = first_claims.groupBy(*FLIGHT_KEY, "capacity", "taken_at").count()
    oversale_rank = {"oversold_at": F.col("capacity").cast(LONG) + 1}
    alerts = values_at_ranks(
        counts_by_time, FLIGHT_KEY, "taken_at", oversale_rank, sized_by=claims
    )
    return alerts.withColumnRenamed(GROUP_SIZE_COLUMN, "sold").join(
        candidates, "flight_id"
    )


def stream_sales_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track sales per flight number in sliding seven-day windows."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    totals = aggregate_weekly_sales(inbox.stream("ticket_flights"))
    drain_updates(totals, warehouse, SALES_WINDOWS.table(warehouse))
    SALES_WINDOWS.compact(warehouse)
    return SALES_WINDOWS.current(warehouse)


def stream_ticket_dedup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate and store sales, regardless of how often or how late duplicates arrive."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    sales_table = warehouse.table(DISTINCT_SALES)
    drain_updates(
        deduplicate_sales_stream(inbox.stream("ticket_flights")), warehouse, sales_table
    )
    return sales_table.read()


def stream_oversale_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain one alert per oversold flight, with the time its sales first exceeded capacity."""
    inbox, warehouse = open_inbox(spark, source_dir, warehouse_dir, batches)
    inbox.prepare("flights_raw", "ticket_flights")
    drain_flights(inbox.in_bulk())
    aircrafts = read_dictionary_or_source(warehouse.aircrafts, inbox.sources)
    check_new_flights_for_oversales(warehouse, aircrafts)
    handler = partial(raise_alerts, warehouse, aircrafts)
    drain(inbox.stream("ticket_flights"), warehouse, OVERSALE_ALERTS.name, handler)
    OVERSALE_ALERTS.compact(warehouse)
    return OVERSALE_ALERTS.current(warehouse).where(F.col("oversold_at").isNotNull())
