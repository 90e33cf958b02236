"""Delay propagation: attribute late departures to late inbound aircraft."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import to_micros
from skytally.functions.punctuality import is_late
from skytally.operators.graph import find_roots
from skytally.operators.intervals import find_latest_covering_interval
from skytally.operators.joins import lookup_join
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

_TURNAROUND_KEY = ("aircraft_code", "airport")
_MICROS_PER_SECOND = to_micros(timedelta(seconds=1))


def with_delay_causes(flights: DataFrame, max_turnaround: timedelta) -> DataFrame:
    """Return late flights with `cause_flight_id`, the late inbound flight each waited for, if any.

    The inbound flight must have the same aircraft model and an earlier scheduled departure. It must
    be scheduled to arrive at most `max_turnaround` before this flight's scheduled departure, and
    have landed by its actual departure. If several match, use the latest arrival, breaking ties by
    smallest id.
    """
    late_flights = materialize(flights.where(F.col("flown") & is_late()))
    # Lookup cost grows with the bit length of the turnaround, so use seconds where possible.
    in_whole_seconds = late_flights.where(
        F.unix_micros("scheduled_departure") % _MICROS_PER_SECOND != 0
    ).isEmpty()
    tick_micros = _MICROS_PER_SECOND if in_whole_seconds else 1

    def to_ticks(timestamp_col: str, offset_micros: int = 0) -> Column:
        shifted = f"(unix_micros({timestamp_col}) + {offset_micros})"
        return F.expr(f"({shifted} - pmod({shifted}, {tick_micros})) div {tick_micros}")

    outbound = late_flights.select(
        "flight_id",
        "departure_delay",
        "aircraft_code",
        F.col("departure_airport").alias("airport"),
        to_ticks("scheduled_departure").alias("position"),
        F.col("actual_departure").alias("time"),
    )
    landed = late_flights.where(
        (F.col("aircraft_code") != "") & F.col("actual_arrival").isNotNull()
    )
    arrival_tick = to_ticks("scheduled_arrival", tick_micros - 1)
    departure_tick = to_ticks("scheduled_departure")
    inbound = landed.select(
        "aircraft_code",
        F.col("arrival_airport").alias("airport"),
        F.greatest(arrival_tick, departure_tick + 1).alias("first"),
        to_ticks("scheduled_arrival", to_micros(max_turnaround)).alias("last"),
        F.col("actual_arrival").alias("time"),
        F.col("flight_id").alias("id"),
    )
    causes = find_latest_covering_interval(
        outbound, inbound, _TURNAROUND_KEY, to_micros(max_turnaround) // tick_micros + 1
    )
    attributed = lookup_join(outbound, causes, [*_TURNAROUND_KEY, "position", "time"])
    return attributed.select(
        "flight_id", "departure_delay", F.col("id").alias("cause_flight_id")
    )


def trace_delay_chains(flights: DataFrame, max_turnaround: timedelta) -> DataFrame:
    """Extend `with_delay_causes` with each flight's root flight and depth in its delay chain."""
    delays = materialize(with_delay_causes(flights, max_turnaround))
    roots = find_roots(
        delays.select("flight_id", "cause_flight_id").toDF("node", "parent")
    )
    return delays.join(roots.toDF("flight_id", "root_flight_id", "depth"), "flight_id")


def delay_propagation(
    spark: SparkSession, source_dir: str, max_turnaround_minutes: int = 120
) -> DataFrame:
    """Trace each late departure back to the flight where its delay began."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return trace_delay_chains(flights, timedelta(minutes=max_turnaround_minutes))
