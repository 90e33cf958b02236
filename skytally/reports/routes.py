"""Route reports computed directly from source data."""

from pyspark.sql import DataFrame, SparkSession

from skytally.defaults import PUNCTUALITY_WINDOW, REPORT_WINDOW
from skytally.functions.dates import DateWindow
from skytally.functions.kpis import KpiTargets
from skytally.functions.punctuality import CANCELLED
from skytally.plans.mart import build_mart
from skytally.plans.routes import (
    performance_report,
    punctuality_report,
    scorecard_report,
)
from skytally.plans.statuses import newest_per_service
from skytally.sources.feeds import Sources


def route_performance(
    spark: SparkSession,
    source_dir: str,
    window: DateWindow = REPORT_WINDOW,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Report capacity, revenue, yield, load factor, RASK and class per route, largest shortfall first."""
    sources = Sources(spark, source_dir)
    mart = build_mart(sources.delivery, sources.dictionaries, window)
    return performance_report(mart, sources.airports, window, targets)


def route_punctuality(
    spark: SparkSession,
    source_dir: str,
    window: DateWindow = PUNCTUALITY_WINDOW,
    status: str | None = None,
) -> DataFrame:
    """Report flights, on-time rate, mean delay and cancellations per route, least punctual first."""
    sources = Sources(spark, source_dir)
    latest_statuses = newest_per_service(sources.statuses)
    return punctuality_report(
        sources.flights, latest_statuses, sources.airports, window, status
    )


def route_cancellations(
    spark: SparkSession,
    source_dir: str,
    window: DateWindow = PUNCTUALITY_WINDOW,
    status: str = CANCELLED,
) -> DataFrame:
    """Build the punctuality report for flights whose latest status is `status` (default 'Cancelled')."""
    return route_punctuality(spark, source_dir, window, status)


def route_scorecard(
    spark: SparkSession,
    source_dir: str,
    window: DateWindow = REPORT_WINDOW,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Report combined commercial and punctuality metrics per route, least punctual first."""
    sources = Sources(spark, source_dir)
    latest_statuses = newest_per_service(sources.statuses)
    mart = build_mart(sources.delivery, sources.dictionaries, window)
    return scorecard_report(
        sources.flights, latest_statuses, mart, sources.airports, window, targets
    )
