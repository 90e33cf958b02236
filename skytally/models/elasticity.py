"""Price elasticity of demand by route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.keys import ROUTE_KEY
from skytally.plans.legs import get_flown_flights_with_sales
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources

# A fit requires at least MIN_FLIGHTS flights and a max/min fare ratio above MIN_FARE_SPREAD.
MIN_FLIGHTS = 3
MIN_FARE_SPREAD = 1.001


def fit_price_elasticities(flights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(sold / capacity) on ln(average fare) per route.

    `flights` is the output of `get_flown_flights_with_sales`.
    """
    x = F.log("avg_fare")
    y = F.log(F.col("sold") / F.col("capacity"))
    routes = flights.where(F.col("avg_fare") > 0).groupBy(*ROUTE_KEY)
    regressions = routes.agg(
        F.count("*").alias("flights"),
        F.regr_slope(y, x).alias("elasticity"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.max("avg_fare") > MIN_FARE_SPREAD * F.min("avg_fare")).alias("fares_vary"),
    )
    return regressions.where(
        F.col("fares_vary") & (F.col("flights") >= MIN_FLIGHTS)
    ).drop("fares_vary")


def route_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each route's elasticity of seats sold with respect to the average fare."""
    sources = Sources(spark, source_dir)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return fit_price_elasticities(
        get_flown_flights_with_sales(flights, sources.tickets, sources.aircrafts)
    )
