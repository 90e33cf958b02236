"""The additive metrics mart: four measures per day, route, aircraft and flight number.

Each measure has one source: `ask` comes from flights, `revenue` from tickets (no-shows and refunds
included), and `boarded_count` and `rpk` from boarding passes. Each feed contributes partial rows
with the other measures set to 0, so loads are append-only and readers aggregate at query time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import EPOCH_DAY, DateWindow, month_key
from skytally.functions.kpis import to_money
from skytally.operators.joins import KeyFilter, union_all
from skytally.plans.boardings import count_passes_per_flight
from skytally.plans.flights import normalize_flights, with_distance_and_ask
from skytally.plans.keys import MART_KEY, ROLLUP_KEY
from skytally.plans.wide import with_flight
from skytally.sources.feeds import Delivery, Dictionaries

MEASURES = ("ask", "revenue", "boarded_count", "rpk")


def to_partial_rows(
    df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Select the keys and all four measures, defaulting omitted measures to 0."""
    defaults = {
        "ask": F.lit(0.0),
        "revenue": to_money(F.lit(0)),
        "boarded_count": F.lit(0).cast("long"),
        "rpk": F.lit(0.0),
    }
    return df.select(
        *keys, *(value.alias(name) for name, value in (defaults | measures).items())
    )


def capacity_share(flights: DataFrame) -> DataFrame:
    """Return one partial mart row with the ASK of each enriched flight row."""
    return to_partial_rows(flights, MART_KEY, ask=F.col("ask"))


def revenue_share(tickets_wide: DataFrame, keys: Sequence[str] = MART_KEY) -> DataFrame:
    """Aggregate the revenue of wide tickets into partial mart rows."""
    totals = tickets_wide.groupBy(*keys).agg(F.sum("amount").alias("amount"))
    return to_partial_rows(totals, keys, revenue=to_money(F.col("amount")))


def traffic_share(boardings_wide: DataFrame) -> DataFrame:
    """Aggregate wide boarding passes into partial mart rows with passenger counts and RPK."""
    return weighted_traffic_contribution(
        boardings_wide.withColumn("passes", F.lit(1)), MART_KEY
    )


def weighted_traffic_contribution(
    boardings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `traffic_share` for pre-aggregated rows, weighted by their `passes` count."""
    totals = boardings.groupBy(*keys).agg(
        F.sum("passes").alias("passes"),
        F.sum(F.col("passes") * F.col("distance_km")).alias("km"),
    )
    return to_partial_rows(totals, keys, boarded_count=F.col("passes"), rpk=F.col("km"))


def measure_sums() -> list[Column]:
    """Return sum expressions for the four measures, preserving their names and types.

    RPK is set to 0 when the passenger count nets to 0, so reversals leave no rounding error.
    """
    return [
        F.sum("ask").alias("ask"),
        to_money(F.sum("revenue")).alias("revenue"),
        F.sum("boarded_count").alias("boarded_count"),
        F.when(F.sum("boarded_count") == 0, 0.0).otherwise(F.sum("rpk")).alias("rpk"),
    ]


def sum_measures(mart: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum the four measures per key."""
    return mart.groupBy(*keys).agg(*measure_sums())


def has_any_measure() -> Column:
    """Return a predicate matching rows with at least one non-zero measure."""
    return F.expr(" OR ".join(f"{measure} != 0" for measure in MEASURES))


def fold(shares: DataFrame) -> DataFrame:
    """Aggregate partial rows by mart key, dropping keys whose measures all sum to 0."""
    return sum_measures(shares, MART_KEY).where(has_any_measure())


def roll_up(mart: DataFrame) -> DataFrame:
    """Sum the four measures per day and aircraft model."""
    return sum_measures(mart, ROLLUP_KEY)


def filter_valid_months(mart: DataFrame) -> DataFrame:
    """Drop rows with no matching flight and add `departure_month`."""
    matched = mart.where(F.col("departure_date") != EPOCH_DAY)
    return matched.withColumn("departure_month", month_key("departure_date"))


def build_mart(
    delivery: Delivery, dictionaries: Dictionaries, window: DateWindow | None = None
) -> DataFrame:
    """Build the mart directly from the feeds, optionally limited to a date window.

    Equivalent to aggregating the wide tables' partial rows, without building the wide tables.
    Tickets and passes are pre-aggregated per flight before the join to flights. The mart key
    determines route and aircraft, so distance and seats are looked up only once per key.
    """
    if window and EPOCH_DAY not in window:
        flights_in_window = delivery.flights.where(
            window.holds_instant("scheduled_departure")
        )
        key_filter = KeyFilter(flights_in_window, "flight_id")
        delivery = Delivery(
            *map(key_filter, (delivery.flights, delivery.tickets, delivery.passes))
        )

    counts = _aggregate_by_mart_key(delivery)
    if window:
        counts = counts.where(window.holds_day("departure_date"))
    return _compute_measures(counts, dictionaries)


def restate_mart(
    mart: DataFrame, flights: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Recompute ASK and RPK with new dictionaries, given the mart's dated source `flights`."""
    sales = mart.selectExpr(*MART_KEY, "revenue AS amount", "boarded_count AS passes")
    return _compute_measures(_with_flight_counts(sales, flights), dictionaries)


def _compute_measures(counts: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    return to_partial_rows(
        with_distance_and_ask(counts, dictionaries),
        MART_KEY,
        ask=F.col("flights") * F.col("ask"),
        revenue=to_money(F.col("amount")),
        boarded_count=F.col("passes"),
        rpk=F.col("passes") * F.col("distance_km"),
    ).where(has_any_measure())


def _aggregate_by_mart_key(delivery: Delivery) -> DataFrame:
    """Count `flights` and `passes` and sum the ticket `amount` per mart key."""
    flights = normalize_flights(delivery.flights)
    sales = delivery.tickets.groupBy("flight_id", "flight_no").agg(
        F.sum("amount").alias("amount")
    )
    boardings = count_passes_per_flight(delivery.passes, delivery.tickets, "flight_no")
    return _with_flight_counts(
        with_flight(union_all([sales, boardings]), flights), flights
    )


def _with_flight_counts(
    sales_and_boardings: DataFrame, flights: DataFrame
) -> DataFrame:
    combined = union_all([sales_and_boardings, flights.withColumn("flights", F.lit(1))])
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("flights", "amount", "passes")
    )
    return combined.groupBy(*MART_KEY).agg(*totals)
