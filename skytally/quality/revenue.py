"""Revenue reconciliation and fare outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.errors import ReconciliationError
from skytally.functions.dates import EPOCH_MONTH, month_key
from skytally.functions.kpis import sum_money
from skytally.operators.joins import lookup_join
from skytally.operators.quantiles import GROUP_SIZE_COLUMN, medians
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY, ROUTE_KEY
from skytally.plans.legs import get_paid_fares, with_boarded
from skytally.plans.mart import build_mart
from skytally.plans.statuses import build_flight_outcomes
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize
from skytally.warehouse.layout import Warehouse

_FARE_GROUP_KEY = (*ROUTE_KEY, "fare_conditions")


def categorize_revenue(
    tickets: DataFrame, passes: DataFrame, flights: DataFrame
) -> DataFrame:
    """Aggregate ticket row counts and revenue per month, bucketed by boarding and flight outcome."""
    agg_exprs = [
        F.sum("ticket_rows").alias("ticket_rows"),
        sum_money("revenue").alias("revenue"),
    ]
    legs = tickets.groupBy(*LEG_KEY).agg(
        F.count("*").alias("ticket_rows"), sum_money("amount").alias("revenue")
    )
    flight_totals = (
        with_boarded(legs, passes).groupBy(*FLIGHT_KEY, "boarded").agg(*agg_exprs)
    )
    month = F.coalesce(month_key("departure_date"), F.lit(EPOCH_MONTH))
    bucket = (
        F.when(F.col("departure_date").isNull(), "unknown_flight")
        .when(F.col("cancelled"), "cancelled")
        .when(F.col("boarded"), "boarded")
        .when(F.col("flown"), "no_show")
        .otherwise("open")
    )
    enriched_totals = lookup_join(flight_totals, flights, FLIGHT_KEY)
    return enriched_totals.groupBy(
        month.alias("departure_month"), bucket.alias("bucket")
    ).agg(*agg_exprs)


def reconcile(buckets: DataFrame, mart: DataFrame) -> DataFrame:
    """Add each month's `mart_revenue` to its buckets; raise unless they sum to it exactly."""
    by_month = mart.groupBy(month_key("departure_date").alias("departure_month"))
    mart_totals = by_month.agg(sum_money("revenue").alias("mart_revenue"))
    comparison = materialize(
        buckets.join(mart_totals, "departure_month", "full").fillna(0)
    )
    monthly_totals = comparison.groupBy("departure_month", "mart_revenue").agg(
        F.sum("revenue").alias("ticket_revenue")
    )
    mismatches = monthly_totals.where(
        F.col("ticket_revenue") != F.col("mart_revenue")
    ).collect()
    if mismatches:
        raise ReconciliationError(
            "; ".join(
                f"{month}: tickets {ticket_revenue}, mart {mart_revenue}"
                for month, mart_revenue, ticket_revenue in sorted(mismatches)
            )
        )
    return comparison.where(F.col("bucket").isNotNull())


def find_fare_outliers(
    fares: DataFrame, max_deviations: int, min_rows: int
) -> DataFrame:
    """Find outlier fares per route and fare class using the median absolute deviation (MAD).

    An outlier is more than `max_deviations` MADs from its group's exact median. The median and MAD
    both come from one histogram of amounts. Decimal arithmetic prevents rounding errors from
    flagging a fare that is exactly at the threshold.
    """
    histogram = materialize(fares.groupBy(*_FARE_GROUP_KEY, "amount").count())
    group_medians = materialize(
        medians(histogram, _FARE_GROUP_KEY, "amount")
        .where(F.col(GROUP_SIZE_COLUMN) >= min_rows)
        .select(
            *_FARE_GROUP_KEY,
            F.col("median").cast("decimal(12,3)").alias("median_amount"),
        )
    )
    deviation = F.abs(F.col("amount") - F.col("median_amount"))
    deviation_counts = (
        lookup_join(histogram, group_medians, _FARE_GROUP_KEY, "inner")
        .groupBy(*_FARE_GROUP_KEY, deviation.alias("deviation"))
        .agg(F.sum("count").alias("count"))
    )
    group_mads = medians(
        deviation_counts, _FARE_GROUP_KEY, "deviation", sized_by=histogram
    )
    group_stats = group_medians.join(
        group_mads.withColumnRenamed("median", "mad"), list(_FARE_GROUP_KEY)
    )
    fares_with_stats = lookup_join(
        fares,
        materialize(group_stats.where(F.col("mad") > 0)),
        _FARE_GROUP_KEY,
        "inner",
    )
    return fares_with_stats.where(deviation > max_deviations * F.col("mad")).select(
        "ticket_no",
        "flight_id",
        *_FARE_GROUP_KEY,
        "amount",
        F.col("median_amount").cast("double"),
        F.col("mad").cast("double"),
    )


def revenue_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly ticket revenue against the mart, raising on any mismatch.

    Revenue is broken down into boarded, no-show, cancelled, open and unknown-flight buckets. Uses
    the stored mart if `warehouse_dir` is given; otherwise builds it from source as the reports do.
    """
    sources = Sources(spark, source_dir)
    if warehouse_dir:
        mart = Warehouse(spark, warehouse_dir).mart.read()
    else:
        mart = build_mart(sources.delivery, sources.dictionaries)
    flights = build_flight_outcomes(sources.flights, sources.statuses)
    return reconcile(categorize_revenue(sources.tickets, sources.passes, flights), mart)


def fare_outliers(
    spark: SparkSession, source_dir: str, max_deviations: int = 10, min_rows: int = 20
) -> DataFrame:
    """Report fares far from the median for their route and class, e.g. misplaced decimal points."""
    sources = Sources(spark, source_dir)
    return find_fare_outliers(
        get_paid_fares(sources.tickets, sources.flights), max_deviations, min_rows
    )
