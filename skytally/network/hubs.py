"""Scheduled onward connections for each arriving flight.

Joining arrivals to departures would be quadratic at a busy hub, so this uses a sweep line. Each
departure's connection window opens at the maximum wait before it and closes just after the minimum
connection cutoff. Running sums over these events count the departures open at each arrival.

The timeline is partitioned by day, and events with the same key are aggregated first. A window
partition therefore holds at most one row per timestamp and remote airport, regardless of how many
flights the hub has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.defaults import MIN_CONNECTION_MINUTES
from skytally.functions.dates import DAY, to_micros, time_slot
from skytally.operators.joins import lookup_join, union_all
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

_HUB_DAY_KEY = ("hub", "day")
_EVENT_COLUMNS = (*_HUB_DAY_KEY, "other_end", "at")


def find_onward_connections(
    flights: DataFrame, min_connection: timedelta, max_wait: timedelta
) -> DataFrame:
    """Return onward flight and airport counts and the first connection per non-cancelled flight.

    Flights back to the arriving flight's origin are excluded.
    """
    operating = materialize(
        flights.where(~F.col("cancelled")).select(
            "flight_id",
            "departure_airport",
            "arrival_airport",
            "scheduled_departure",
            "scheduled_arrival",
        )
    )
    arrivals = operating.select(
        "flight_id",
        F.col("arrival_airport").alias("hub"),
        time_slot("scheduled_arrival", DAY).alias("day"),
        F.col("departure_airport").alias("other_end"),
        F.unix_micros("scheduled_arrival").alias("at"),
    )
    arrival_events = arrivals.select(
        *_EVENT_COLUMNS, F.lit(0).alias("change"), F.lit(True).alias("lands")
    )
    events = union_all(
        [_departure_events(operating, min_connection, max_wait), arrival_events]
    )
    timeline = events.groupBy(*_EVENT_COLUMNS).agg(
        F.sum("change").alias("change"),
        F.min("closing_id").alias("closing_id"),
        F.max("lands").alias("lands"),
    )
    connections = _with_next_flight(_with_open_counts(timeline)).where("lands")
    return lookup_join(arrivals, connections, _EVENT_COLUMNS, "inner").select(
        "flight_id", "hub", "onward_flights", "onward_airports", "next_flight_id"
    )


def _departure_events(
    flights: DataFrame, min_connection: timedelta, max_wait: timedelta
) -> DataFrame:
    """Emit open and close events for each departure on every day its connection window overlaps."""
    window_start = F.unix_micros("scheduled_departure") - to_micros(max_wait)
    window_end = F.unix_micros("scheduled_departure") - to_micros(min_connection)
    days = F.sequence(
        *(
            time_slot(F.timestamp_micros(bound), DAY)
            for bound in (window_start, window_end)
        )
    )
    open_event = (window_start, F.lit(1), F.lit(None).cast("long"))
    close_event = (window_end + 1, F.lit(-1), F.col("flight_id"))
    return flights.withColumn("day", F.explode(days)).select(
        F.col("departure_airport").alias("hub"),
        "day",
        F.col("arrival_airport").alias("other_end"),
        F.stack(F.lit(2), *open_event, *close_event).alias(
            "at", "change", "closing_id"
        ),
    )


def _with_open_counts(timeline: DataFrame) -> DataFrame:
    """Add open flight and destination counts at each event, excluding those to its `other_end`."""
    hub_window = Window.partitionBy(*_HUB_DAY_KEY).orderBy("at")
    route_window = Window.partitionBy(*_HUB_DAY_KEY, "other_end").orderBy("at")
    is_served = (F.col("route_open") > 0).cast("int")
    was_served = (F.col("route_open") - F.col("change") > 0).cast("int")
    return timeline.withColumn(
        "route_open", F.sum("change").over(route_window)
    ).withColumns(
        {
            "onward_flights": F.sum("change").over(hub_window) - F.col("route_open"),
            "onward_airports": F.sum(is_served - was_served).over(hub_window)
            - is_served,
        }
    )


def _with_next_flight(timeline: DataFrame) -> DataFrame:
    """Add the first departure to close after each event, skipping those to its `other_end`.

    If the next departure is skipped, fall back to its `alternative`: the first subsequent departure
    to a different destination.
    """
    desc_window = Window.partitionBy(*_HUB_DAY_KEY).orderBy(
        F.desc("at"), F.desc("closing_id")
    )
    later_rows = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_times = Window.partitionBy(*_HUB_DAY_KEY).orderBy(F.desc("at"))
    later_times = later_times.rangeBetween(Window.unboundedPreceding, -1)

    is_close_event = F.col("closing_id").isNotNull()
    departure = F.when(is_close_event, F.struct("at", "closing_id", "other_end"))
    destination_change = F.when(
        is_close_event & (F.col("follower.other_end") != F.col("other_end")),
        F.col("follower"),
    )
    candidate = F.when(
        is_close_event, F.struct("at", "closing_id", "other_end", "alternative")
    )
    returns_to_origin = F.col("next.other_end") == F.col("other_end")
    next_flight_id = F.when(returns_to_origin, F.col("next.alternative")).otherwise(
        F.col("next.closing_id")
    )
    return (
        timeline.withColumn("follower", F.min(departure).over(later_rows))
        .withColumn(
            "alternative", F.min(destination_change).over(desc_window)["closing_id"]
        )
        .withColumn("next", F.min(candidate).over(later_times))
        .withColumn(
            "next_flight_id", F.when(F.col("onward_flights") > 0, next_flight_id)
        )
    )


def hub_connectivity(
    spark: SparkSession,
    source_dir: str,
    min_connection_minutes: int = MIN_CONNECTION_MINUTES,
    max_wait_minutes: int = 360,
) -> DataFrame:
    """Count the scheduled onward flights and destinations for each arriving flight."""
    sources = Sources(spark, source_dir)
    wait_bounds = (
        timedelta(minutes=wait) for wait in (min_connection_minutes, max_wait_minutes)
    )
    return find_onward_connections(
        build_flight_outcomes(sources.flights, sources.statuses), *wait_bounds
    )
