"""Spill estimation: demand lost because flights sold out.

Observed sales are capped at the booking limit. Demand per route and aircraft model is assumed to
be log-normal and is fitted by maximum likelihood, treating sold-out flights as right-censored
observations (Cohen, 1959). The fit needs only a few sufficient statistics per route and model, so
it is solved within a single row and the data is read once.
"""

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import normal
from skytally.functions.kpis import to_money, safe_divide
from skytally.operators.joins import lookup_join
from skytally.plans.keys import ROUTE_KEY
from skytally.plans.legs import get_flown_flights_with_sales
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize

# Enough bisection steps to narrow any interval to double precision.
_BISECTION_STEPS = 64

# Pseudo-observations added to each fit, based on the network-wide load. Without this prior, the
# demand estimate would be unbounded on a route where every flight sold out.
PRIOR_FLIGHTS = 2.0
MIN_VARIANCE = 1e-4

# Maps each column to the power of log load that it sums over uncensored (not sold-out) flights.
_UNCENSORED_SUM_POWERS = {"open_count": 0, "open_total": 1, "open_squares": 2}


def estimate_spill_by_route(flights: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Estimate demand and spill per route from the output of `get_flown_flights_with_sales`.

    `seats_needed` is the mean cabin size that would carry all demand on `coverage` of the flights.
    """
    fitted = _aggregate_log_load_stats(flights).withColumn("fit", _censored_fit())
    mean = F.col("fit.mean")
    stddev = F.sqrt("fit.variance")
    # Expected demand for a sold-out flight is the log-normal's conditional mean above the limit.
    z = (F.col("log_limit") - mean) / stddev
    tail_ratio = F.try_divide(normal.upper_tail(z - stddev), normal.upper_tail(z))
    sold_out_demand = F.col("capacity") * F.exp(mean + stddev**2 / 2) * tail_ratio
    spill = F.greatest(
        sold_out_demand * F.col("full") - F.col("sold_when_full"), F.lit(0.0)
    )
    seats_needed = F.col("capacity") * F.exp(
        mean + NormalDist().inv_cdf(coverage) * stddev
    )

    def average_per_flight(seats: Column) -> Column:
        return F.sum(seats * F.col("flights")) / F.sum("flights")

    spill_by_model = fitted.withColumn("turned_away", spill)
    routes = spill_by_model.groupBy(*ROUTE_KEY).agg(
        F.sum("flights").alias("flights"),
        F.sum("full").alias("sold_out_flights"),
        F.sum("sold").alias("sold"),
        (F.sum("sold") + F.sum("turned_away")).alias("demand"),
        F.sum("turned_away").alias("turned_away"),
        to_money(F.sum(F.col("turned_away") * F.col("fares") / F.col("sold"))).alias(
            "lost_revenue"
        ),
        average_per_flight(F.col("capacity")).alias("seats"),
        average_per_flight(seats_needed).alias("seats_needed"),
    )
    return routes.withColumn("spill_rate", safe_divide("turned_away", "demand"))


def _aggregate_log_load_stats(flights: DataFrame) -> DataFrame:
    """Aggregate sufficient statistics of log load, ln(sold / capacity), per route and model."""
    histogram = materialize(
        flights.groupBy(*ROUTE_KEY, "aircraft_code", "capacity", "sold").agg(
            F.count("*").alias("count"),
            F.sum(F.col("avg_fare") * F.col("sold")).alias("fares"),
        )
    )
    count = F.col("count")
    log_load = F.log(F.col("sold") / F.col("capacity"))
    limit = F.coalesce("booking_limit", F.col("capacity") + 1)
    sold_out_count = F.when(F.col("sold") >= limit, count).otherwise(0)

    def with_prior(name: str) -> Column:
        network_moment = histogram.select(
            F.sum(count * log_load ** _UNCENSORED_SUM_POWERS[name]) / F.sum(count)
        ).scalar()
        return F.col(name) + PRIOR_FLIGHTS * network_moment

    with_limits = lookup_join(
        histogram, _infer_booking_limits(histogram), ["aircraft_code"]
    )
    stats = with_limits.groupBy(*ROUTE_KEY, "aircraft_code", "capacity").agg(
        F.sum(count).alias("flights"),
        F.sum(sold_out_count).alias("full"),
        F.sum(count * F.col("sold")).alias("sold"),
        F.sum(sold_out_count * F.col("sold")).alias("sold_when_full"),
        F.sum("fares").alias("fares"),
        # Continuity correction: demand up to half a seat below the limit rounds up to it.
        F.max(F.log((limit - 0.5) / F.col("capacity"))).alias("log_limit"),
        *(
            F.sum((count - sold_out_count) * log_load**power).alias(name)
            for name, power in _UNCENSORED_SUM_POWERS.items()
        ),
    )
    return stats.withColumns(
        {name: with_prior(name) for name in _UNCENSORED_SUM_POWERS}
    )


def _infer_booking_limits(histogram: DataFrame) -> DataFrame:
    """Infer each model's limit as the mode of sales at or above capacity, as airlines overbook."""
    full_flights = histogram.where(F.col("sold") >= F.col("capacity"))
    counts = full_flights.groupBy("aircraft_code", "sold").agg(
        F.sum("count").alias("count")
    )
    sales_mode = F.max(F.struct("count", "sold"))["sold"]
    return counts.groupBy("aircraft_code").agg(sales_mode.alias("booking_limit"))


def _censored_fit() -> Column:
    """Return the maximum likelihood estimates of the `mean` and `variance` of log load.

    Given z, the z-score of the limit, the variance equation is a quadratic. The mean equation then
    has a single root in z, which bisection finds regardless of how many flights sold out.
    """
    count, total, sum_squares = map(F.col, _UNCENSORED_SUM_POWERS)
    variance = F.greatest(
        sum_squares / count - (total / count) ** 2, F.lit(MIN_VARIANCE)
    )
    limit_gap = F.col("log_limit") - total / count

    def compute_mean_shift(z: Column) -> Column:
        """Return the censoring correction to the uncensored mean, in standard deviations."""
        return F.col("full") / count * normal.upper_tail_mean(z)

    def solve_stddev(shift: Column) -> Column:
        return (shift * limit_gap + F.sqrt((shift * limit_gap) ** 2 + 4 * variance)) / 2

    def bisect(z: Column, step: Column) -> Column:
        is_too_high = _evaluate_once(
            compute_mean_shift(z),
            lambda shift: solve_stddev(shift) * (z + shift) > limit_gap,
        )
        search_radius = F.abs(limit_gap) / F.sqrt(variance) + normal.MAX_Z_SCORE
        return (
            z + F.when(is_too_high, -search_radius).otherwise(search_radius) / 2**step
        )

    def estimate_params(shift: Column) -> Column:
        mean = total / count + solve_stddev(shift) * shift
        return F.struct(
            mean.alias("mean"), (solve_stddev(shift) ** 2).alias("variance")
        )

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    return F.aggregate(
        steps,
        F.lit(0.0),
        bisect,
        lambda z: _evaluate_once(compute_mean_shift(z), estimate_params),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` as a lambda argument so Spark evaluates it once."""
    return F.transform(F.array(value), func)[0]


def unconstrained_demand(
    spark: SparkSession, source_dir: str, coverage: float = 0.95
) -> DataFrame:
    """Estimate unconstrained demand and spill per route, sorted by lost revenue descending."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    routes = estimate_spill_by_route(
        get_flown_flights_with_sales(flights, sources.tickets, sources.aircrafts),
        coverage,
    )
    return routes.orderBy(F.desc("lost_revenue"), *ROUTE_KEY)
