"""Itinerary reports: ordered ticket legs, missed connections and origin-destination flows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import to_micros, month_key
from skytally.functions.kpis import sum_money
from skytally.operators.ordered import OrderedGroups
from skytally.plans.flights import build_timetable
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.legs import (
    build_itineraries,
    compute_net_sales,
    join_sales_to_flights,
    with_boarded,
)
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources


def summarize_missed_connections(
    legs: DataFrame, tickets: DataFrame, min_transfer: timedelta
) -> DataFrame:
    """Summarize connections per hub and month; `legs` must include `boarded` and flight outcomes."""
    itinerary_legs = build_itineraries(
        legs, tickets, "cancelled", "flown", "actual_arrival", "boarded"
    ).rows
    transfer_micros = F.unix_micros("actual_departure") - F.unix_micros(
        "inbound.actual_arrival"
    )
    is_too_tight = (
        F.col("flown")
        & F.col("inbound.flown")
        & (transfer_micros < to_micros(min_transfer))
    )
    is_missed = is_too_tight & F.col("inbound.boarded") & ~F.col("boarded")
    by_hub_month = itinerary_legs.where("connects").groupBy(
        F.col("departure_airport").alias("hub"),
        month_key("departure_date").alias("departure_month"),
    )
    return by_hub_month.agg(
        F.count("*").alias("connections"),
        F.count_if(F.col("cancelled") | F.col("inbound.cancelled")).alias(
            "with_cancellation"
        ),
        F.count_if(is_too_tight).alias("too_tight"),
        F.count_if(is_missed).alias("missed"),
        sum_money(F.when(is_missed, F.col("net_amount"))).alias("missed_revenue"),
    )


def build_journeys(tickets: OrderedGroups) -> DataFrame:
    """Group connecting legs into journeys, with origin, destination, first hub (if any) and revenue."""
    sort_key = F.struct(*tickets.order_by)
    legs = tickets.running_sum("journey_no", (~F.col("connects")).cast("int")).rows
    return legs.groupBy("ticket_no", "journey_no").agg(
        F.min_by("departure_airport", sort_key).alias("origin"),
        F.max_by("arrival_airport", sort_key).alias("destination"),
        F.min_by("departure_airport", F.when(F.col("connects"), sort_key)).alias(
            "first_hub"
        ),
        sum_money("net_amount").alias("revenue"),
    )


def aggregate_od_flows(journeys: DataFrame) -> DataFrame:
    """Aggregate `build_journeys` output by origin and destination, with the most common first hub."""
    od_key = ("origin", "destination")
    hub_totals = journeys.groupBy(*od_key, "first_hub").agg(
        F.count("*").alias("count"), F.sum("revenue").alias("revenue")
    )
    is_connecting = F.col("first_hub").isNotNull()
    hub_sort_key = F.when(is_connecting, F.struct(-F.col("count"), "first_hub"))
    return hub_totals.groupBy(*od_key).agg(
        F.sum("count").alias("journeys"),
        F.sum(F.when(is_connecting, F.col("count")).otherwise(0)).alias(
            "connecting_journeys"
        ),
        sum_money("revenue").alias("revenue"),
        F.min(hub_sort_key)["first_hub"].alias("top_hub"),
    )


def ticket_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each ticket's legs in order, with fare, booking lead time, and boarding and connection flags."""
    sources = Sources(spark, source_dir)
    sales = with_boarded(compute_net_sales(sources.tickets), sources.passes)
    flights = build_timetable(sources.flights).drop("flight_no", "aircraft_code")
    legs = join_sales_to_flights(sales, flights, sources.tickets)
    return (
        build_itineraries(legs, sources.tickets)
        .position("leg_no")
        .rows.select(
            "ticket_no",
            "flight_id",
            F.col("leg_no").cast("int"),
            *ROUTE_KEY,
            "scheduled_departure",
            "scheduled_arrival",
            "departure_date",
            "fare_conditions",
            "amount",
            "net_amount",
            "sold_at",
            "lead_days",
            "boarded",
            "connects",
        )
    )


def missed_connections(
    spark: SparkSession, source_dir: str, min_transfer_minutes: int = 30
) -> DataFrame:
    """Report booked connections disrupted by delays or cancellations, per transfer airport and month."""
    sources = Sources(spark, source_dir)
    sales = with_boarded(compute_net_sales(sources.tickets), sources.passes)
    legs = join_sales_to_flights(
        sales, build_flight_outcomes(sources.flights, sources.statuses), sources.tickets
    )
    return summarize_missed_connections(
        legs, sources.tickets, timedelta(minutes=min_transfer_minutes)
    )


def origin_destination_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report passenger origin-destination flows, treating connecting legs as one journey."""
    sources = Sources(spark, source_dir)
    legs = join_sales_to_flights(
        compute_net_sales(sources.tickets),
        build_timetable(sources.flights),
        sources.tickets,
    )
    return aggregate_od_flows(build_journeys(build_itineraries(legs, sources.tickets)))
