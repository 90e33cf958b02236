"""Sales reports by flight, fare class and booking lead time. Redelivered legs are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.dates import month_key
from skytally.functions.fares import normalize_fare_class
from skytally.functions.kpis import safe_divide, sum_money
from skytally.plans.dictionaries import with_aircraft
from skytally.plans.flights import build_timetable, with_route_distance
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.legs import (
    compute_net_sales,
    join_sales_to_flights,
    with_boarded,
    with_sales_metrics,
)
from skytally.plans.statuses import build_flight_outcomes
from skytally.plans.wide import deduplicate_sales
from skytally.sources.feeds import Dictionaries, Sources

# Days before departure at which the booking curve is evaluated.
BOOKING_CURVE_LEAD_DAYS = (90, 60, 30, 14, 7, 3, 1, 0)


def compute_flight_economics(
    flights: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Compute sales, load factor and RASK per flight from outcomes enriched by `with_sales_metrics`."""
    flights_with_capacity = with_aircraft(
        flights, dictionaries.aircrafts, "capacity"
    ).fillna(0, ["capacity"])
    enriched_flights = with_route_distance(flights_with_capacity, dictionaries.airports)
    capacity = F.col("capacity")
    seats_sold = F.col("sold")
    return enriched_flights.select(
        "flight_id",
        "departure_date",
        *ROUTE_KEY,
        "flown",
        "capacity",
        "distance_km",
        "sold",
        "boarded",
        F.when(F.col("flown"), seats_sold - F.col("boarded")).alias("no_shows"),
        F.when(capacity > 0, F.greatest(seats_sold - capacity, F.lit(0))).alias(
            "oversold"
        ),
        "revenue",
        "avg_fare",
        F.when(capacity > 0, safe_divide("boarded", capacity)).alias("load_factor"),
        safe_divide("revenue", capacity * F.col("distance_km")).alias("rask"),
    )


def compute_fare_class_mix(legs: DataFrame) -> DataFrame:
    """Compute leg count, revenue, revenue share and no-show rate per route and fare class."""
    no_show_flag = F.when(F.col("flown"), (~F.col("boarded")).cast("int"))
    class_metrics = legs.groupBy(
        *ROUTE_KEY, normalize_fare_class("fare_conditions").alias("fare_class")
    ).agg(
        F.count("*").alias("legs"),
        sum_money("net_amount").alias("revenue"),
        F.avg(no_show_flag).alias("no_show_rate"),
    )
    revenue_share = safe_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy(*ROUTE_KEY))
    )
    return class_metrics.select(
        *ROUTE_KEY,
        "fare_class",
        "legs",
        "revenue",
        revenue_share.alias("revenue_share"),
        "no_show_rate",
    )


def compute_booking_curve(legs: DataFrame) -> DataFrame:
    """Compute cumulative sales per route and month at each of `BOOKING_CURVE_LEAD_DAYS`.

    All curve points are computed in one aggregation and then exploded into rows, which avoids
    replicating the input legs.
    """

    def build_curve_point(days_before: int) -> Column:
        is_sold = F.col("lead_days") >= days_before
        return F.struct(
            F.lit(days_before).alias("days_before"),
            F.count_if(is_sold).alias("legs_sold"),
            sum_money(F.when(is_sold, F.col("amount"))).alias("revenue"),
            (F.count_if(is_sold) / F.count("*")).alias("sold_share"),
        )

    by_route_month = legs.groupBy(
        *ROUTE_KEY, month_key("departure_date").alias("departure_month")
    )
    curves = by_route_month.agg(
        F.array(*map(build_curve_point, BOOKING_CURVE_LEAD_DAYS)).alias("points")
    )
    return curves.select(*ROUTE_KEY, "departure_month", F.inline("points"))


def flight_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report seats sold, no-shows, overbooking, revenue, load factor and RASK per flight."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return compute_flight_economics(
        with_sales_metrics(flights, sources.tickets, sources.passes),
        sources.dictionaries,
    )


def fare_class_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales, revenue and no-show rate per route and fare class."""
    sources = Sources(spark, source_dir)
    sales = with_boarded(compute_net_sales(sources.tickets), sources.passes)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return compute_fare_class_mix(
        join_sales_to_flights(sales, flights, sources.tickets)
    )


def booking_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cumulative sales by days before departure, per route and month."""
    sources = Sources(spark, source_dir)
    sales = deduplicate_sales(sources.tickets)
    return compute_booking_curve(
        join_sales_to_flights(sales, build_timetable(sources.flights), sources.tickets)
    )
