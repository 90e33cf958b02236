"""Operational reports: flight outcomes, delays and disruptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.kpis import safe_divide
from skytally.functions.punctuality import is_late, punctuality_metrics
from skytally.operators.ordered import ordered_groups
from skytally.operators.quantiles import (
    GROUP_SIZE_COLUMN,
    nearest_rank,
    values_at_ranks,
)
from skytally.plans.flights import with_local_departure
from skytally.plans.keys import DEPARTURE_ORDER, ROUTE_KEY
from skytally.plans.statuses import build_flight_outcomes, build_status_periods
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact departure delay percentiles and mean minutes recovered per route, for flown flights."""
    has_landed = F.col("actual_arrival") > F.col("actual_departure")
    recovered_minutes = F.when(
        has_landed, F.col("departure_delay") - F.col("arrival_delay")
    )
    by_delay = flights.where("flown").groupBy(*ROUTE_KEY, "departure_delay")
    histogram = materialize(
        by_delay.agg(
            F.count("*").alias("count"),
            F.sum(recovered_minutes).alias("recovered"),
            F.count(recovered_minutes).alias("landed"),
        )
    )
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in (50, 90, 99)}
    percentiles = values_at_ranks(histogram, ROUTE_KEY, "departure_delay", ranks)
    route_stats = histogram.groupBy(*ROUTE_KEY).agg(
        F.max("departure_delay").alias("max_delay"),
        safe_divide(F.sum("recovered"), F.sum("landed")).alias("avg_recovered"),
    )
    return percentiles.withColumnRenamed(GROUP_SIZE_COLUMN, "flights").join(
        route_stats, list(ROUTE_KEY)
    )


def find_disruption_streaks(
    flights: DataFrame, min_length: int, sized_by: DataFrame | None = None
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive late or cancelled flights per flight number.

    Uses gaps and islands: the running count of on-time flights is constant within a streak, so it
    serves as the streak ID.
    """
    flown_or_cancelled = flights.where(F.col("flown") | F.col("cancelled")).select(
        "flight_no",
        "scheduled_departure",
        "flight_id",
        "departure_date",
        "cancelled",
        (F.col("cancelled") | is_late()).alias("disrupted"),
    )
    by_flight_no = ordered_groups(
        flown_or_cancelled, ["flight_no"], DEPARTURE_ORDER, sized_by
    )
    flights_with_streak_id = by_flight_no.running_sum(
        "run", (~F.col("disrupted")).cast("int")
    ).rows
    by_streak = flights_with_streak_id.where("disrupted").groupBy("flight_no", "run")
    streaks = by_streak.agg(
        F.min(F.struct(*DEPARTURE_ORDER))["flight_id"].alias("first_flight_id"),
        F.min("departure_date").alias("first_day"),
        F.max("departure_date").alias("last_day"),
        F.count("*").alias("flights"),
        F.count_if("cancelled").alias("cancelled_flights"),
    )
    return streaks.where(F.col("flights") >= min_length).drop("run")


def flight_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per flight with its latest status, delays and whether it flew."""
    sources = Sources(spark, source_dir)
    return build_flight_outcomes(sources.flights, sources.statuses)


def status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight's status validity periods, for point-in-time lookups."""
    return build_status_periods(Sources(spark, source_dir).statuses)


def punctuality_by_local_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report departure punctuality per airport, local weekday and local hour."""
    sources = Sources(spark, source_dir)
    flights = with_local_departure(
        build_flight_outcomes(sources.flights, sources.statuses), sources.airports
    )
    by_local_hour = flights.groupBy("departure_airport", "local_weekday", "local_hour")
    return by_local_hour.agg(*punctuality_metrics())


def route_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report exact delay percentiles and mean time recovered in flight per route."""
    return compute_delay_percentiles(flight_outcomes(spark, source_dir))


def disruption_streaks(
    spark: SparkSession, source_dir: str, min_length: int = 3
) -> DataFrame:
    """Report streaks of late or cancelled flights per flight number, to identify chronic disruption."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return find_disruption_streaks(flights, min_length, sized_by=sources.flights)
