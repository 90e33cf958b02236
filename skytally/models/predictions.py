"""Models trained on departures before a cutoff date and applied to those on or after it.

Each output includes the actual outcome for evaluation. No feature is derived from that outcome.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import TRAINING_CUTOFF
from skytally.functions.dates import iso_weekday, utc_day, utc_hour
from skytally.functions.fares import normalize_fare_class
from skytally.functions.kpis import safe_divide, route_label
from skytally.functions.punctuality import is_late
from skytally.models.learning import (
    cyclical_month_features,
    with_estimate,
    with_probability,
)
from skytally.operators.joins import KeyFilter, lookup_join
from skytally.plans.dictionaries import with_aircraft
from skytally.plans.flights import (
    build_timetable,
    with_local_departure,
    with_route_distance,
)
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.plans.legs import join_sales_to_flights, with_boarded
from skytally.plans.statuses import build_flight_outcomes
from skytally.plans.wide import deduplicate_sales
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

# Cap on booking lead time; earlier bookings are too sparse to model separately.
MAX_LEAD_DAYS = 120

# Added to bookings on hand before scaling pickup, so a flight with none can still gain bookings.
PICKUP_BASE = 2.0

# Regularization strength per model; shrinks the effects of rare routes and airports towards zero.
NO_SHOW_PENALTY = 4.0
LATENESS_PENALTY = 8.0
FARE_PENALTY = 20.0
PICKUP_PENALTY = 50.0


def no_show_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each leg's no-show probability from features available at booking time."""
    sources = Sources(spark, source_dir)
    features = {
        "route": route_label(),
        "fare_class": normalize_fare_class("fare_conditions"),
        # Use five-day buckets so that more examples share the same feature values.
        "lead_months": F.floor(_clamped_lead_days() / 5) * 5 / 30,
        "unpaid": F.col("amount") <= 0,
    }

    def build_examples(flights: DataFrame) -> DataFrame:
        flight_filter = KeyFilter(flights, "flight_id")
        tickets = flight_filter(sources.tickets)
        passes = flight_filter(sources.passes)
        legs = join_sales_to_flights(
            with_boarded(deduplicate_sales(tickets), passes), flights, tickets
        )
        return legs.withColumns({**features, "no_show": ~F.col("boarded")})

    train, test = _train_test_split(_get_flown_flights(sources), cutoff, build_examples)
    scored = with_probability(test, train, "no_show", list(features), NO_SHOW_PENALTY)
    return scored.select(*LEG_KEY, "no_show", "probability")


def late_departure_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of departing more than 15 minutes late from timetable features."""
    sources = Sources(spark, source_dir)
    features = {
        "start": F.col("departure_airport"),
        "route": route_label(),
        "model": F.col("aircraft_code"),
        "local_period": F.floor(F.col("local_hour") / 3).cast("string"),
        "network_period": F.floor(utc_hour("scheduled_departure") / 3).cast("string"),
        **cyclical_month_features("departure_date"),
    }
    flights = with_local_departure(_get_flown_flights(sources), sources.airports)
    train, test = _train_test_split(
        flights.withColumns({**features, "late": is_late()}), cutoff
    )
    scored = with_probability(test, train, "late", list(features), LATENESS_PENALTY)
    return scored.select("flight_id", "late", "probability")


def fare_model(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the expected fare of each paid leg, as a baseline for detecting underpricing.

    Effects are multiplicative, so the target is log fare. Unseen routes are priced by distance.
    """
    sources = Sources(spark, source_dir)
    features = {
        "route": route_label(),
        "fare_class": normalize_fare_class("fare_conditions"),
        "lead_band": F.floor(2 * F.sqrt(_clamped_lead_days())).cast("string"),
        "log_distance": F.log1p("distance_km"),
        **cyclical_month_features("departure_date"),
    }

    def build_examples(flights: DataFrame) -> DataFrame:
        tickets = KeyFilter(flights, "flight_id")(sources.tickets)
        paid_sales = deduplicate_sales(tickets).where(F.col("amount") > 0)
        return join_sales_to_flights(paid_sales, flights, tickets).withColumns(features)

    flights = with_route_distance(build_timetable(sources.flights), sources.airports)
    train, test = _train_test_split(flights, cutoff, build_examples)
    scored = with_estimate(test, train, F.log("amount"), list(features), FARE_PENALTY)
    return scored.select(*LEG_KEY, "amount", F.exp("estimate").alias("expected_amount"))


def flight_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    days_before: int = 14,
) -> DataFrame:
    """Forecast each flight's final sales from bookings on hand `days_before` days before departure.

    The target is the pickup ratio: remaining sales per booking on hand.
    """
    sources = Sources(spark, source_dir)
    flights = materialize(
        with_aircraft(_get_flown_flights(sources), sources.aircrafts, "capacity")
    )
    features = {
        "route": route_label(),
        "model": F.col("aircraft_code"),
        "weekday": iso_weekday("departure_date").cast("string"),
        "load_on_hand": F.round(
            F.least(F.zeroifnull(safe_divide("on_hand", "capacity")), F.lit(1.0)), 1
        ),
    }
    examples = _with_bookings(flights, sources.tickets, days_before)
    train, test = _train_test_split(examples.withColumns(features), cutoff)
    base = F.col("on_hand") + PICKUP_BASE
    pickup_ratio = (F.col("sold") - F.col("on_hand")) / base
    scored = with_estimate(
        test, train, pickup_ratio, list(features), PICKUP_PENALTY, weight=base
    )
    forecast = F.col("on_hand") + F.greatest("estimate", F.lit(0.0)) * base
    return scored.select("flight_id", "on_hand", "sold", forecast.alias("forecast"))


def _with_bookings(
    flights: DataFrame, tickets: DataFrame, days_before: int
) -> DataFrame:
    """Add leg counts per flight: `sold` in total, and `on_hand` at `days_before` days out."""
    legs = tickets.groupBy(*LEG_KEY).agg(utc_day(F.min("received_at")).alias("sold_on"))
    daily_sales = legs.groupBy(*FLIGHT_KEY, "sold_on").count()
    flight_sales = lookup_join(
        daily_sales, flights.select(*FLIGHT_KEY, "departure_date"), FLIGHT_KEY, "inner"
    )
    early_sales = F.when(
        F.datediff("departure_date", "sold_on") >= days_before, F.col("count")
    )
    bookings = flight_sales.groupBy(*FLIGHT_KEY).agg(
        F.sum(early_sales).alias("on_hand"), F.sum("count").alias("sold")
    )
    return flights.join(bookings, "flight_id", "left").fillna(0, ["on_hand", "sold"])


def _get_flown_flights(sources: Sources) -> DataFrame:
    return build_flight_outcomes(sources.flights, sources.statuses).where("flown")


def _clamped_lead_days() -> Column:
    return F.least(F.greatest("lead_days", F.lit(0)), F.lit(MAX_LEAD_DAYS))


def _train_test_split(
    flights: DataFrame,
    cutoff: date,
    build_examples: Callable[[DataFrame], DataFrame] = lambda flights: flights,
) -> tuple[DataFrame, DataFrame]:
    """Return training examples for departures before `cutoff` and test examples for the rest."""
    flights = materialize(flights)
    is_train = F.col("departure_date") < cutoff
    return build_examples(flights.where(is_train)), build_examples(
        flights.where(~is_train)
    )
