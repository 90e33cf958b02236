"""Late-arriving data checks: arrival lag and its impact on monthly metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import REPORT_WINDOW
from skytally.functions.dates import DateWindow, month_key, utc_day
from skytally.operators.joins import lookup_join, union_labelled
from skytally.operators.quantiles import (
    GROUP_SIZE_COLUMN,
    nearest_rank,
    values_at_ranks,
)
from skytally.plans.flights import build_timetable
from skytally.plans.keys import FLIGHT_KEY, ROUTE_KEY
from skytally.plans.mart import build_mart, sum_measures
from skytally.sources.feeds import Delivery, Dictionaries, Sources, received_before
from skytally.sources.scratch import materialize


def compute_drift_since_close(
    feeds: Delivery, dictionaries: Dictionaries, window: DateWindow
) -> DataFrame:
    """Compare each route's totals as of the window's end with its current totals for that window."""

    def compute_route_totals(delivery: Delivery, suffix: str) -> DataFrame:
        return sum_measures(
            build_mart(delivery, dictionaries, window), ROUTE_KEY
        ).select(
            *ROUTE_KEY,
            F.col("revenue").alias(f"revenue_{suffix}"),
            F.col("boarded_count").alias(f"passengers_{suffix}"),
            F.col("ask").alias(f"ask_{suffix}"),
        )

    totals_at_close = compute_route_totals(
        feeds.where(received_before(window.end)), "at_close"
    )
    comparison = totals_at_close.join(
        compute_route_totals(feeds, "final"), list(ROUTE_KEY), "full"
    ).fillna(0)
    return comparison.selectExpr(
        *ROUTE_KEY,
        "revenue_at_close",
        "revenue_final",
        "passengers_at_close",
        "passengers_final",
        "ask_at_close",
        "ask_final",
        "revenue_at_close != revenue_final OR passengers_at_close != passengers_final AS changed",
    )


def compute_arrival_lag(feed_records: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute percentiles of days from departure to record receipt, per `feed` and departure month."""
    daily_counts = feed_records.groupBy(
        "feed", *FLIGHT_KEY, utc_day("received_at").alias("load_date")
    ).count()
    by_lag = lookup_join(daily_counts, flights, FLIGHT_KEY, "inner").groupBy(
        "feed",
        month_key("departure_date").alias("departure_month"),
        F.datediff("load_date", "departure_date").alias("days"),
    )
    histogram = materialize(by_lag.agg(F.sum("count").alias("count")))
    ranks = {
        f"p{percentile}_days": nearest_rank(percentile) for percentile in (50, 99, 100)
    }
    lag_percentiles = values_at_ranks(
        histogram, ["feed", "departure_month"], "days", ranks
    )
    return lag_percentiles.withColumnRenamed(GROUP_SIZE_COLUMN, "row_count")


def late_data_impact(
    spark: SparkSession, source_dir: str, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Report how records received after month-end close changed each route's totals."""
    sources = Sources(spark, source_dir)
    return compute_drift_since_close(sources.delivery, sources.dictionaries, window)


def feed_settling_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many days after departure each feed is complete, to help schedule month-end close.

    The lag is negative for records received before the departure date. Unknown flights are excluded.
    """
    sources = Sources(spark, source_dir)
    feed_names = ("flight_statuses", "ticket_flights", "boarding_passes")
    feed_records = union_labelled(
        "feed", dict(zip(feed_names, sources.read_all(*feed_names)))
    )
    return compute_arrival_lag(feed_records, build_timetable(sources.flights))
