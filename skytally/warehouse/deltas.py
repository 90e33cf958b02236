"""Daily mart deltas for each feed."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.dates import utc_day
from skytally.plans.boardings import count_passes_per_flight
from skytally.plans.flights import enrich_flights
from skytally.plans.keys import MART_KEY
from skytally.plans.mart import (
    capacity_share,
    weighted_traffic_contribution,
    revenue_share,
)
from skytally.plans.wide import widen_tickets, with_flight
from skytally.sources.feeds import Sources

_DAILY_KEY = ("load_date", *MART_KEY)


def capacity_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one partial mart row per flight row, contributing only ASK."""
    return capacity_share(_flights(Sources(spark, source_dir)))


def revenue_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return partial revenue sums by mart key and the UTC date the tickets were received."""
    sources = Sources(spark, source_dir)
    wide = widen_tickets(sources.tickets, _flights(sources))
    return revenue_share(_with_load_date(wide), _DAILY_KEY)


def traffic_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return partial passenger and RPK sums by mart key and the UTC date passes were received."""
    sources = Sources(spark, source_dir)
    passes = _with_load_date(sources.passes)
    pass_counts = count_passes_per_flight(
        passes, sources.tickets, "flight_no", "load_date"
    )
    return weighted_traffic_contribution(
        with_flight(pass_counts, _flights(sources)), _DAILY_KEY
    )


def _flights(sources: Sources) -> DataFrame:
    return enrich_flights(sources.flights, sources.dictionaries)


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", utc_day("received_at"))
