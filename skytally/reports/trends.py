"""Time-series and network-level reports on the mart. Rows with no matching flight are excluded.

All windows run over daily or monthly route aggregates, so window partition sizes depend on the
number of dates and airports, not on a route's traffic volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.dates import month_key
from skytally.functions.kpis import (
    KpiTargets,
    commercial_ratios,
    to_money,
    performance_class,
    safe_divide,
    revenue_gap,
)
from skytally.operators.joins import lookup_join
from skytally.operators.ordered import ordered_groups
from skytally.plans.dictionaries import with_cities
from skytally.plans.keys import ROUTE_KEY, ROUTE_MONTH_KEY
from skytally.plans.mart import (
    MEASURES,
    build_mart,
    measure_sums,
    sum_measures,
    filter_valid_months,
)
from skytally.sources.feeds import Sources
from skytally.sources.scratch import materialize


def compute_monthly_trend(
    mart: DataFrame, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Compare each route-month that has positive revenue with the previous calendar month."""
    month = F.trunc("departure_date", "month").alias("month")
    monthly = sum_measures(filter_valid_months(mart), [*ROUTE_KEY, month]).where(
        F.col("revenue") > 0
    )
    kpis = monthly.withColumns(
        {**commercial_ratios(), "performance": performance_class(targets)}
    )

    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("month")
    prev_row = F.lag(F.struct("month", "performance", "revenue")).over(route_window)
    prev_month = F.when(
        F.col("earlier.month") == F.add_months("month", -1), F.col("earlier")
    )
    return kpis.withColumn("earlier", prev_row).select(
        *ROUTE_KEY,
        month_key("month").alias("departure_month"),
        "revenue",
        "yield",
        "load_factor",
        "performance",
        prev_month["performance"].alias("previous_performance"),
        (safe_divide("revenue", prev_month["revenue"]) - 1).alias("revenue_growth"),
    )


def compute_rolling_kpis(mart: DataFrame, days: int) -> DataFrame:
    """Compute KPIs over the trailing `days` for every date from a route's first to its last."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("departure_date")
    days_to_next = F.datediff(
        F.lead("departure_date").over(route_window), "departure_date"
    )
    gap_filled = (
        sum_measures(filter_valid_months(mart), [*ROUTE_KEY, "departure_date"])
        .withColumn("idle_days", F.zeroifnull(days_to_next - 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_days")))
        .withColumn("report_date", F.date_add("departure_date", "offset"))
    )
    trailing = (
        Window.partitionBy(*ROUTE_KEY).orderBy("report_date").rowsBetween(1 - days, 0)
    )
    rolling_sums = {
        measure: F.sum(F.when(F.col("offset") == 0, F.col(measure)).otherwise(0)).over(
            trailing
        )
        for measure in MEASURES
    }
    return gap_filled.withColumns(rolling_sums).select(
        *ROUTE_KEY,
        "report_date",
        to_money(F.col("revenue")).alias("revenue"),
        F.col("boarded_count").alias("passengers"),
        *(ratio.alias(name) for name, ratio in commercial_ratios().items()),
    )


def build_kpi_cube(mart: DataFrame) -> DataFrame:
    """Build a cube of measures and ratios by month, departure airport and aircraft model."""
    subtotal_labels = {
        "departure_month": 0,
        "departure_airport": "ALL",
        "aircraft_code": "ALL",
    }
    dimensions = list(subtotal_labels)
    # The cube expands each input row into eight, so pre-aggregate the mart to its finest grain.
    cells = sum_measures(filter_valid_months(mart), dimensions)
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"), *measure_sums()
    )
    labelled = cube.fillna(subtotal_labels).select("level", *dimensions, *MEASURES)
    return labelled.withColumns(commercial_ratios())


def rank_underperforming_routes(
    mart: DataFrame, targets: KpiTargets, places: int
) -> DataFrame:
    """Rank routes below target RASK per month and airport, with price and demand effects."""
    routes = sum_measures(filter_valid_months(mart), ROUTE_MONTH_KEY)
    rounded_gap = F.round(revenue_gap(targets), 2)
    airport_month_window = Window.partitionBy("departure_month", "departure_airport")
    rank = F.row_number().over(
        airport_month_window.orderBy(rounded_gap, "arrival_airport")
    )
    revenue_at_target_yield = targets.min_yield * F.col("rpk")
    return (
        routes.where((F.col("revenue") > 0) & (rounded_gap < 0))
        .select(
            "departure_month",
            "departure_airport",
            rank.alias("place"),
            "arrival_airport",
            revenue_gap(targets).alias("revenue_gap"),
            (F.col("revenue") - revenue_at_target_yield).alias("price_effect"),
            (revenue_at_target_yield - targets.target_rask * F.col("ask")).alias(
                "demand_effect"
            ),
        )
        .where(F.col("place") <= places)
    )


def aggregate_city_pair_markets(mart: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate traffic in both directions per city pair, with its cumulative revenue share."""
    routes = with_cities(sum_measures(filter_valid_months(mart), ROUTE_KEY), airports)
    origin = F.coalesce(F.nullif("dep_city", F.lit("")), "departure_airport")
    dest = F.coalesce(F.nullif("arr_city", F.lit("")), "arrival_airport")
    passengers = F.col("boarded_count")
    city_pair = (
        F.least(origin, dest).alias("city_a"),
        F.greatest(origin, dest).alias("city_b"),
    )
    totals = routes.groupBy(*city_pair).agg(
        F.count("*").alias("routes"),
        F.sum(F.when(origin <= dest, passengers).otherwise(0)).alias("passengers_ab"),
        F.sum(F.when(origin > dest, passengers).otherwise(0)).alias("passengers_ba"),
        to_money(F.sum("revenue")).alias("revenue"),
        safe_divide(F.sum("rpk"), F.sum("ask")).alias("load_factor"),
    )
    markets = materialize(totals.where(F.col("revenue") > 0))
    shares = lookup_join(markets, _compute_cumulative_shares(markets), ["revenue"])
    return shares.select(*markets.columns, "cumulative_share")


def _compute_cumulative_shares(markets: DataFrame) -> DataFrame:
    """For each revenue value, return the share of total revenue from markets at or above it."""
    levels = markets.groupBy("revenue").agg(F.sum("revenue").alias("at_level"))
    descending = ordered_groups(
        levels.withColumn("depth", -F.col("revenue")), [], ["depth"]
    )
    subtotal = F.col("at_level")
    totals = (
        descending.total("overall", subtotal).running_sum("at_or_above", subtotal).rows
    )
    return totals.select(
        "revenue", safe_divide("at_or_above", "overall").alias("cumulative_share")
    )


def route_monthly_trend(
    spark: SparkSession, source_dir: str, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Report month-over-month revenue, ratios and performance class for each route."""
    return compute_monthly_trend(
        _build_mart_from_sources(Sources(spark, source_dir)), targets
    )


def route_rolling_kpis(
    spark: SparkSession, source_dir: str, days: int = 28
) -> DataFrame:
    """Report rolling revenue, yield, load factor and RASK per route and day, with no date gaps."""
    return compute_rolling_kpis(
        _build_mart_from_sources(Sources(spark, source_dir)), days
    )


def network_kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report dashboard KPIs by month, departure airport and aircraft model, with all subtotals.

    `level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for airport, 1 for aircraft.
    """
    return build_kpi_cube(_build_mart_from_sources(Sources(spark, source_dir)))


def worst_routes_per_airport(
    spark: SparkSession,
    source_dir: str,
    targets: KpiTargets = KpiTargets(),
    places: int = 3,
) -> DataFrame:
    """Report each airport's largest monthly revenue gaps, split into price and demand effects."""
    return rank_underperforming_routes(
        _build_mart_from_sources(Sources(spark, source_dir)), targets, places
    )


def city_pair_markets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report traffic and revenue concentration by city pair, across all airports of each city.

    The airport code is used as a fallback when the city name is missing.
    """
    sources = Sources(spark, source_dir)
    return aggregate_city_pair_markets(
        _build_mart_from_sources(sources), sources.airports
    )


def _build_mart_from_sources(sources: Sources) -> DataFrame:
    return build_mart(sources.delivery, sources.dictionaries)
