"""Overbooking limits by route, based on historical no-show rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.errors import InvalidArgumentError
from skytally.operators.joins import lookup_join
from skytally.operators.skew import repartition_for_grouping
from skytally.plans.dictionaries import with_aircraft
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY, ROUTE_KEY
from skytally.plans.legs import with_boarded
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

# Pseudo-count of boarded passengers that smooths each route's show rate towards 1, so routes with
# little history get conservative limits.
CAUTION_LEGS = 100


def compute_booking_limits(flights: DataFrame, risk: float) -> DataFrame:
    """Compute the highest booking limit per route and model with P(shows > capacity) <= `risk`.

    `flights` must have `capacity`, `sold` and `boarded`. Passengers are assumed to show up
    independently at their route's show rate, so the number of shows is binomial.
    """
    if not 0 < risk < 1:
        raise InvalidArgumentError("the risk must lie between 0 and 1")
    route_model_stats = materialize(
        flights.groupBy(*ROUTE_KEY, "aircraft_code", "capacity").agg(
            F.count("*").alias("flights"),
            F.max("sold").alias("most_sold"),
            F.sum("sold").alias("sold"),
            F.sum("boarded").alias("boarded"),
        )
    )
    show_rate = (F.sum("boarded") + CAUTION_LEGS) / (F.sum("sold") + CAUTION_LEGS)
    route_show_rates = route_model_stats.groupBy(*ROUTE_KEY).agg(
        show_rate.alias("show_rate")
    )
    return lookup_join(route_model_stats, route_show_rates, ROUTE_KEY).select(
        *ROUTE_KEY,
        "aircraft_code",
        "capacity",
        "flights",
        "most_sold",
        "show_rate",
        _max_tickets_within_risk(risk).alias("booking_limit"),
    )


def _max_tickets_within_risk(risk: float) -> Column:
    """Binary search for the limit between capacity and the upper bound from Markov's inequality."""
    capacity = F.col("capacity").cast("long")
    show_rate = F.col("show_rate")
    max_extra_tickets = (capacity + 1) / show_rate / (1 - risk) - capacity
    steps = F.transform(
        F.sequence(F.floor(F.log2(max_extra_tickets)), F.lit(0)), lambda bit: 2**bit
    )

    def try_increase(limit: Column, step: Column) -> Column:
        candidate = limit + step.cast("long")
        return F.when(
            _probability_within_capacity(candidate) >= 1 - risk, candidate
        ).otherwise(limit)

    return F.when(show_rate < 1, F.aggregate(steps, capacity, try_increase)).otherwise(
        capacity
    )


def _probability_within_capacity(tickets: Column) -> Column:
    """Evaluate the binomial CDF at `capacity`, computing its terms by recurrence in log space."""
    show_rate = F.col("show_rate")

    def make_state(log_term: Column, total: Column) -> Column:
        return F.struct(log_term.alias("log_term"), total.alias("total"))

    def add_term(acc: Column, shows: Column) -> Column:
        term_ratio = (tickets - shows) / (shows + 1) * show_rate / (1 - show_rate)
        log_term = acc["log_term"]
        return make_state(log_term + F.log(term_ratio), acc["total"] + F.exp(log_term))

    initial_state = make_state(tickets * F.log1p(-show_rate), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(0), "capacity"), initial_state, add_term)[
        "total"
    ]


def overbooking_limits(
    spark: SparkSession, source_dir: str, risk: float = 0.05
) -> DataFrame:
    """Compute booking limits per route and aircraft model for the given denied-boarding `risk`."""
    sources = Sources(spark, source_dir)
    sold_legs = repartition_for_grouping(
        sources.tickets.select(*LEG_KEY), LEG_KEY
    ).distinct()
    legs_by_flight = with_boarded(sold_legs, sources.passes).groupBy(*FLIGHT_KEY)
    sales = legs_by_flight.agg(
        F.count("*").alias("sold"), F.count_if("boarded").alias("boarded")
    )
    flown = (
        build_flight_outcomes(sources.flights, sources.statuses)
        .where("flown")
        .join(sales, "flight_id")
    )
    with_capacity = with_aircraft(flown, sources.aircrafts, "capacity").where(
        F.col("capacity") > 0
    )
    return compute_booking_limits(with_capacity, risk)
