"""All-pairs shortest paths and earliest arrivals between airports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import MIN_CONNECTION_MINUTES, REPORT_WINDOW
from skytally.functions.dates import DAY, to_micros, utc_midnight, time_slot
from skytally.operators.graph import cheapest_paths
from skytally.operators.ordered import ordered_groups
from skytally.plans.dictionaries import filter_known_airports
from skytally.plans.flights import with_route_distance
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize


def shortest_paths(flights_raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the minimum leg count and shortest distance over routes between known airports."""
    routes = filter_known_airports(flights_raw.select(*ROUTE_KEY).distinct(), airports)
    edges = materialize(with_route_distance(routes, airports))

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = paths.join(edges, F.col("destination") == F.col("departure_airport"))
        return extended.withColumns(
            {
                "destination": F.col("arrival_airport"),
                "cost": F.col("cost") + F.col("distance_km"),
            }
        )

    best_paths = cheapest_paths(
        edges.toDF("origin", "destination", "cost"), extend_paths
    )
    return best_paths.selectExpr(
        "origin", "destination", "fewest_legs AS min_legs", "cost AS min_km"
    )


def fastest_trips(
    flights: DataFrame, start: date, min_connection: timedelta
) -> DataFrame:
    """Find the earliest scheduled arrivals from `start` and the fewest legs that achieve them."""
    valid_flights = flights.where(
        ~F.col("cancelled")
        & (F.col("scheduled_departure") >= utc_midnight(start))
        & (F.col("scheduled_arrival") > F.col("scheduled_departure"))
    )
    intervals = materialize(_earliest_arrival_intervals(valid_flights, start))

    def extend_trips(trips: DataFrame) -> DataFrame:
        ready_at = F.timestamp_micros(F.unix_micros("cost") + to_micros(min_connection))
        can_connect = (
            (F.col("destination") == F.col("departure_airport"))
            & (time_slot(ready_at, DAY) == F.col("day"))
            & (F.col("ready_after") < ready_at)
            & (ready_at <= F.col("scheduled_departure"))
        )
        return trips.join(intervals, can_connect).withColumns(
            {"destination": F.col("arrival_airport"), "cost": F.col("arrival")}
        )

    direct_trips = intervals.select(*ROUTE_KEY, "arrival").toDF(
        "origin", "destination", "cost"
    )
    best_trips = cheapest_paths(direct_trips, extend_trips)
    return best_trips.select(
        "origin", "destination", F.col("cost").alias("earliest_arrival"), "legs"
    )


def _earliest_arrival_intervals(flights: DataFrame, start: date) -> DataFrame:
    """Compute each route's earliest `arrival` for passengers ready in (`ready_after`, departure].

    The intervals don't overlap, so a trip matches one row per route instead of every later flight.
    Each interval is exploded to one row per `day` it overlaps, making the lookup an equi-join.
    """
    departures = flights.groupBy(*ROUTE_KEY, "scheduled_departure").agg(
        F.min("scheduled_arrival").alias("own_arrival")
    )
    ascending = ordered_groups(
        materialize(departures), ROUTE_KEY, ["scheduled_departure"]
    )
    intervals = ascending.previous("earlier").rows.withColumns(
        {
            "ready_after": F.coalesce(
                "earlier.scheduled_departure", utc_midnight(start)
            ),
            "time_left": -F.unix_micros("scheduled_departure"),
        }
    )
    descending = ordered_groups(
        intervals, ROUTE_KEY, ["time_left"], sized_by=ascending.rows
    )
    days = F.sequence(
        time_slot("ready_after", DAY), time_slot("scheduled_departure", DAY)
    )
    return descending.running_min("arrival", F.col("own_arrival")).rows.select(
        *ROUTE_KEY,
        "ready_after",
        "scheduled_departure",
        "arrival",
        F.explode(days).alias("day")
    )


def network_shortest_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the minimum leg count and shortest flown distance for each connected airport pair."""
    sources = Sources(spark, source_dir)
    return shortest_paths(sources.flights, sources.airports)


def earliest_arrivals(
    spark: SparkSession,
    source_dir: str,
    start: date = REPORT_WINDOW.start,
    min_connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Compute the earliest scheduled arrival for each connected airport pair."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return fastest_trips(flights, start, timedelta(minutes=min_connection_minutes))
