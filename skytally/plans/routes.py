"""The three route reports. A route is directed: A to B and B to A are different routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import DateWindow, minutes_between, month_key
from skytally.functions.kpis import (
    KpiTargets,
    commercial_ratios,
    round_for_display,
    performance_class,
    safe_divide,
    revenue_gap,
    route_label,
)
from skytally.functions.punctuality import is_cancelled, is_on_time, positive_delay
from skytally.operators.joins import lookup_join
from skytally.plans.dictionaries import with_cities
from skytally.plans.flights import normalize_flights
from skytally.plans.keys import FLIGHT_KEY, ROUTE_KEY, ROUTE_MONTH_KEY
from skytally.plans.mart import MEASURES, measure_sums, sum_measures
from skytally.plans.statuses import get_status_facts

# Load factor tolerance the performance report allows before rating a low-yield route 'Poor'.
LOAD_TOLERANCE = 1e-6

_SERVICE_DAY_KEY = ("flight_no", "departure_date", *ROUTE_KEY)
_PUNCTUALITY_MEASURES = (
    "total_flights",
    "on_time",
    "delay_minutes",
    "delayed",
    "cancelled_flights",
)


def performance_report(
    mart: DataFrame,
    airports: DataFrame,
    window: DateWindow,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Return commercial metrics for routes with positive revenue, largest shortfall first."""
    routes = sum_measures(mart.where(window.holds_day("departure_date")), ROUTE_KEY)
    ranked = _get_routes_with_revenue(routes, airports).orderBy(
        revenue_gap(targets), route_label()
    )
    return ranked.select(*_route_columns(), *_display_metric_columns(targets))


def monthly_performance(
    totals: DataFrame, airports: DataFrame, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Return monthly `performance_report` rows from measure totals per month and route."""
    routes = _get_routes_with_revenue(totals, airports)
    return routes.select(
        "departure_month", *_route_columns(), *_display_metric_columns(targets)
    )


def punctuality_report(
    flights: DataFrame,
    current_statuses: DataFrame,
    airports: DataFrame,
    window: DateWindow,
    status: str | None = None,
) -> DataFrame:
    """Return flight count, OTP, mean delay and cancellations per route, least punctual first.

    If `status` is given, include only flights whose latest status matches it exactly.
    """
    df = _with_status(flights, current_statuses, window)
    if status is not None:
        df = df.where(F.col("status") == status)
    routes = with_cities(_aggregate_punctuality(df, ROUTE_KEY), airports)
    return routes.select(*_route_columns(), *_punctuality_columns()).orderBy(
        "otp", "route"
    )


def scorecard_report(
    flights: DataFrame,
    current_statuses: DataFrame,
    mart: DataFrame,
    airports: DataFrame,
    window: DateWindow,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Return unrounded commercial and punctuality metrics per route, least punctual first.

    Mart totals for a flight number, day and route are counted once per flight row, so a number that
    flies twice in a day is double-counted. Use `performance_report` for totals that reconcile.
    """
    services = _aggregate_punctuality(
        _with_status(flights, current_statuses, window), _SERVICE_DAY_KEY
    )
    mart_totals = sum_measures(
        mart.where(window.holds_day("departure_date")), _SERVICE_DAY_KEY
    )
    weighted = services.join(mart_totals, list(_SERVICE_DAY_KEY), "left").withColumns(
        {
            measure: F.zeroifnull(measure) * F.col("total_flights")
            for measure in MEASURES
        }
    )
    punctuality_sums = (F.sum(name).alias(name) for name in _PUNCTUALITY_MEASURES)
    routes = _get_routes_with_revenue(
        weighted.groupBy(*ROUTE_KEY).agg(*measure_sums(), *punctuality_sums), airports
    )
    return routes.select(
        *_route_columns(),
        F.col("ask").alias("total_ask"),
        F.col("boarded_count").alias("total_passengers"),
        F.col("revenue").alias("total_revenue"),
        *(value.alias(name) for name, value in commercial_ratios().items()),
        performance_class(targets).alias("performance"),
        *_punctuality_columns(),
    ).orderBy("otp", "route")


def monthly_route_report(
    flights: DataFrame,
    current_statuses: DataFrame,
    mart: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Return mart totals and punctuality metrics for every month and route with flights."""
    month = month_key("departure_date").alias("departure_month")
    routes = _aggregate_punctuality(
        _with_status(flights, current_statuses).select("*", month), ROUTE_MONTH_KEY
    )
    mart_totals = sum_measures(mart.select("*", month), ROUTE_MONTH_KEY)
    return with_cities(
        routes.join(mart_totals, list(ROUTE_MONTH_KEY), "left"), airports
    ).select(
        "departure_month",
        *_route_columns(),
        *(F.zeroifnull(measure).alias(measure) for measure in MEASURES),
        *_punctuality_columns(),
    )


def _get_routes_with_revenue(routes: DataFrame, airports: DataFrame) -> DataFrame:
    return with_cities(routes.where(F.col("revenue") > 0), airports)


def _with_status(
    flights: DataFrame, current_statuses: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Add the latest status and departure delay to the flights in the window.

    Statuses are not filtered by date because a flight may have been rescheduled.
    """
    if window:
        flights = flights.where(window.holds_instant("scheduled_departure"))
    delay = minutes_between("scheduled_departure", "actual_departure")
    joined = lookup_join(
        normalize_flights(flights), get_status_facts(current_statuses), FLIGHT_KEY
    )
    return joined.withColumn("departure_delay", delay)


def _aggregate_punctuality(flights: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Aggregate punctuality into additive counts and sums that can be rolled up further."""
    return flights.groupBy(*keys).agg(
        F.count("*").alias("total_flights"),
        F.count_if(is_on_time()).alias("on_time"),
        F.sum(positive_delay()).alias("delay_minutes"),
        F.count(positive_delay()).alias("delayed"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
    )


def _route_columns() -> list[Column | str]:
    return [route_label().alias("route"), "dep_city", "arr_city"]


def _display_metric_columns(targets: KpiTargets) -> list[Column]:
    decimals = {"yield": 2, "load_factor": 4, "rask": 2}
    ratios = commercial_ratios()
    return [
        F.bround("ask", 0).alias("total_ask"),
        F.col("boarded_count").alias("total_passengers"),
        F.col("revenue").alias("total_revenue"),
        *(
            round_for_display(value, decimals[name]).alias(name)
            for name, value in ratios.items()
        ),
        performance_class(targets, LOAD_TOLERANCE).alias("performance"),
    ]


def _punctuality_columns() -> list[Column | str]:
    return [
        "total_flights",
        safe_divide("on_time", "total_flights").alias("otp"),
        safe_divide("delay_minutes", "delayed").alias("avg_delay"),
        "cancelled_flights",
    ]
