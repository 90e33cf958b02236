"""Legs: one row per ticket and flight, with redelivered records deduplicated.

The steps are separate, so that a job runs only the shuffles for the columns it needs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import to_micros, utc_day
from skytally.functions.kpis import safe_divide, sum_money
from skytally.operators.joins import lookup_join, never_broadcast, salted_lookup
from skytally.operators.ordered import OrderedGroups, ordered_groups
from skytally.operators.skew import (
    repartition_by_row_count,
    estimate_key_stats,
    repartition_for_grouping,
)
from skytally.plans.dictionaries import with_aircraft
from skytally.plans.flights import build_timetable
from skytally.plans.keys import DEPARTURE_ORDER, FLIGHT_KEY, LEG_KEY, ROUTE_KEY
from skytally.plans.wide import SALE_ORDER, deduplicate_sales
from skytally.sources import schemas

MAX_CONNECTION_TIME = timedelta(hours=24)


def get_paid_fares(tickets: DataFrame, flights_raw: DataFrame) -> DataFrame:
    """Add the route to ticket rows with a positive amount and a known flight, keeping duplicates."""
    routes = build_timetable(flights_raw).select(*FLIGHT_KEY, *ROUTE_KEY)
    paid_tickets = tickets.where(F.col("amount") > 0)
    return salted_lookup(
        paid_tickets, routes, FLIGHT_KEY, ["ticket_no", "received_at"], "inner"
    )


def compute_net_sales(tickets: DataFrame) -> DataFrame:
    """Deduplicate sales as in `deduplicate_sales` and add `net_amount`.

    The net amount is the fare plus refunds, upgrades and fees, each counted once. Both aggregations
    share one shuffle by leg. If a leg is too large for one task, each aggregation shuffles
    separately instead, after partial aggregation has reduced that leg.
    """
    tickets = repartition_for_grouping(tickets, LEG_KEY)
    charges = tickets.groupBy(*schemas.SALE.names).agg(
        F.min("received_at").alias("received_at")
    )
    sales = charges.groupBy(*LEG_KEY).agg(
        F.min(F.struct(*SALE_ORDER)).alias("first"),
        sum_money("amount").alias("net_amount"),
    )
    return sales.select(*LEG_KEY, "first.*", "net_amount")


def with_boarded(sales: DataFrame, passes: DataFrame) -> DataFrame:
    """Add a `boarded` flag to rows that are unique per flight and ticket."""
    boarded_legs = (
        repartition_for_grouping(passes.select(*LEG_KEY), LEG_KEY)
        .distinct()
        .withColumn("boarded", F.lit(True))
    )
    return sales.join(never_broadcast(boarded_legs), list(LEG_KEY), "left").fillna(
        False, ["boarded"]
    )


def join_sales_to_flights(
    sales: DataFrame, flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Inner join `sales` to `flights` (one row per flight) and add `lead_days`.

    `tickets` is the source feed of `sales`. Flights that are hot keys in it are salted by ticket.
    """
    dated_sales = sales.drop("flight_no").withColumnRenamed("received_at", "sold_at")
    if (stats := estimate_key_stats(tickets, FLIGHT_KEY)).has_hot_key:
        legs = salted_lookup(
            dated_sales, flights, FLIGHT_KEY, ["ticket_no"], "inner", tickets
        )
    else:
        legs = lookup_join(
            repartition_by_row_count(dated_sales, FLIGHT_KEY, stats.rows),
            flights,
            FLIGHT_KEY,
            "inner",
        )
    return legs.withColumn(
        "lead_days", F.datediff("departure_date", utc_day("sold_at"))
    )


def build_itineraries(
    legs: DataFrame, tickets: DataFrame, *inbound_columns: str
) -> OrderedGroups:
    """Order each ticket's legs by departure, adding `connects` and the previous leg as `inbound`.

    A leg connects if it departs within a day from the previous leg's arrival airport and is not a
    return flight. `inbound` also holds `inbound_columns`. `tickets` is the source feed of `legs`.
    """
    groups = ordered_groups(legs, ["ticket_no"], DEPARTURE_ORDER, tickets)
    groups = groups.previous(
        "inbound", [*ROUTE_KEY, "scheduled_arrival", *inbound_columns]
    )
    layover_micros = F.unix_micros("scheduled_departure") - F.unix_micros(
        "inbound.scheduled_arrival"
    )
    is_connection = (
        (F.col("departure_airport") == F.col("inbound.arrival_airport"))
        & (F.col("arrival_airport") != F.col("inbound.departure_airport"))
        & layover_micros.between(0, to_micros(MAX_CONNECTION_TIME))
    )
    return groups.with_column("connects", F.coalesce(is_connection, F.lit(False)))


def with_sales_metrics(
    flights: DataFrame, tickets: DataFrame, passes: DataFrame
) -> DataFrame:
    """Add the leg aggregates `sold`, `avg_fare`, `boarded` and net `revenue` to unique flights."""
    legs_by_flight = with_boarded(compute_net_sales(tickets), passes).groupBy(
        *FLIGHT_KEY
    )
    totals = legs_by_flight.agg(
        *_sales_aggregates(),
        F.count_if("boarded").alias("boarded"),
        sum_money("net_amount").alias("revenue"),
    )
    return flights.join(totals, "flight_id", "left").fillna(
        0, ["sold", "boarded", "revenue"]
    )


def get_flown_flights_with_sales(
    flights: DataFrame, tickets: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Return flown flights that have seats and sales, with `capacity`, `sold` and `avg_fare`."""
    totals = deduplicate_sales(tickets).groupBy(*FLIGHT_KEY).agg(*_sales_aggregates())
    with_capacity = with_aircraft(flights.where("flown"), aircrafts, "capacity")
    return with_capacity.where(F.col("capacity") > 0).join(totals, "flight_id")


def _sales_aggregates() -> list[Column]:
    return [
        F.count("*").alias("sold"),
        safe_divide(F.sum("amount"), F.count("*")).alias("avg_fare"),
    ]
