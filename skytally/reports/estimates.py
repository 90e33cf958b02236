"""Fast approximate reports based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skytally.functions.dates import month_key
from skytally.functions.kpis import to_money, route_label
from skytally.plans.boardings import ticketed_passes
from skytally.plans.flights import normalize_flights, enrich_flights
from skytally.plans.legs import get_paid_fares
from skytally.plans.mart import filter_valid_months
from skytally.plans.wide import widen_tickets, with_flight
from skytally.sources.feeds import Sources
from skytally.sources.schemas import INT, TEXT, schema
from skytally.sources.tables import TableSpec
from skytally.warehouse.layout import TICKETS_WIDE, Warehouse

TRAVELLER_SKETCHES = TableSpec(
    "traveller_sketches", schema(route=TEXT, departure_month=INT, sketch=BinaryType())
)
TICKET_SAMPLE = TableSpec("ticket_sample", TICKETS_WIDE.schema, ("departure_date",))

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
FARE_PERCENTILES = (10, 50, 90, 99)


def build_traveller_sketches(boardings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of ticket numbers per route and month."""
    by_route_month = filter_valid_months(boardings).groupBy(
        route_label().alias("route"), "departure_month"
    )
    return by_route_month.agg(
        F.hll_sketch_agg("ticket_no", SKETCH_PRECISION).alias("sketch")
    )


def estimate_distinct_travellers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickets per route and month, with subtotals and a grand total.

    Month 0 denotes all months and route 'ALL' denotes all routes.
    """
    travellers = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("travellers")
    totals = sketches.cube("route", "departure_month").agg(travellers)
    return totals.fillna({"route": "ALL", "departure_month": 0})


def estimate_fare_quantiles(fares: DataFrame) -> DataFrame:
    """Compute approximate percentiles of `amount` per route and across all routes ('ALL')."""
    probabilities = [percentile / 100 for percentile in FARE_PERCENTILES]
    route_rollup = fares.withColumn("route", route_label()).rollup("route")
    route_stats = route_rollup.agg(
        F.count("*").alias("ticket_rows"),
        F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias("values"),
    )
    return route_stats.fillna({"route": "ALL"}).select(
        "route",
        "ticket_rows",
        *(
            F.col("values")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(FARE_PERCENTILES)
        ),
    )


def estimate_revenue(sample: DataFrame, one_in: int) -> DataFrame:
    """Compute Horvitz-Thompson monthly revenue estimates for a sampling probability of 1/`one_in`."""
    sum_of_squares = F.sum(F.col("amount").cast("double") ** 2)
    return sample.groupBy(month_key("departure_date").alias("departure_month")).agg(
        F.count("*").alias("sample_rows"),
        to_money(F.sum("amount") * one_in).alias("estimated_revenue"),
        F.sqrt(one_in * (one_in - 1) * sum_of_squares).alias("standard_error"),
    )


def approx_route_travellers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store sketches of boarded tickets per route and month, then estimate traveller totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    passes = ticketed_passes(sources.passes, sources.tickets)
    boardings = with_flight(passes, normalize_flights(sources.flights))
    stored_sketches = warehouse.table(TRAVELLER_SKETCHES).replace(
        build_traveller_sketches(boardings)
    )
    return estimate_distinct_travellers(stored_sketches)


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate percentiles of paid fares per route and for the whole network."""
    sources = Sources(spark, source_dir)
    return estimate_fare_quantiles(get_paid_fares(sources.tickets, sources.flights))


def sampled_revenue_estimate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Store a random sample of denormalized tickets and estimate monthly revenue with standard errors."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    flights = enrich_flights(sources.flights, sources.dictionaries)
    # Sample at the scan, before any shuffle, so that a retried task selects the same rows.
    sampled_tickets = sources.tickets.sample(fraction=1 / one_in, seed=seed)
    stored_sample = warehouse.table(TICKET_SAMPLE).replace(
        widen_tickets(sampled_tickets, flights)
    )

    tickets_per_flight = with_flight(
        sources.tickets.groupBy("flight_id").count(), flights
    )
    by_month = tickets_per_flight.groupBy(
        month_key("departure_date").alias("departure_month")
    )
    monthly_counts = by_month.agg(F.sum("count").alias("ticket_rows"))
    return monthly_counts.join(
        estimate_revenue(stored_sample, one_in), "departure_month", "left"
    ).fillna(0)
