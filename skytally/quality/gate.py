"""A data quality gate for the warehouse: only rows that pass validation are published.

A row is rejected with the first reason that applies:

- `repeat`: a duplicate of an earlier flight (by id), ticket (by all sale columns) or pass (by leg).
- `invalid`: a flight with a missing or unknown code, identical airports or impossible times.
- `no_parent`: a ticket whose flight, or a pass whose ticket, was not accepted.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.dates import utc_day
from skytally.functions.kpis import to_money
from skytally.operators.joins import (
    aligned_lookup,
    salted_lookup,
    union_all,
    union_labelled,
)
from skytally.operators.ranges import RANGE_COLUMN, KeyRanges, as_stored
from skytally.plans.flights import enrich_flights
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.plans.mart import capacity_share, fold, revenue_share, traffic_share
from skytally.plans.wide import (
    FARE_COLUMNS,
    SALE_ORDER,
    compute_flight_ranges,
    lookup_flight,
    widen_passes,
    widen_tickets,
    with_ticket_flight,
)
from skytally.quality.flights import basic_rules, with_dictionary_lookups
from skytally.session import TABLE_SETTINGS, default_settings
from skytally.sources import schemas
from skytally.sources.feeds import Sources
from skytally.sources.schemas import SOURCE_SCHEMAS, TEXT, schema
from skytally.sources.scratch import materialize, scratch_scope
from skytally.sources.tables import Load, StagedReload, Table, TableSpec
from skytally.warehouse.bulk import begin_bulk_load
from skytally.warehouse.layout import BOARDINGS_WIDE, TICKETS_WIDE, Warehouse
from skytally.warehouse.mart import require_matching_totals
from skytally.warehouse.summaries import rebuild_summaries

ACCEPTED = "accepted"


def validate_feeds(sources: Sources) -> dict[str, DataFrame]:
    """Return each feed with a rejection `reason` column, which is null for accepted rows.

    Large ticket and pass feeds are validated in flight id ranges, reusing the partitioning needed
    for the parent joins. Their results also include `RANGE_COLUMN` and their wide table's columns.
    """
    flights = with_dictionary_lookups(
        _flag_duplicates(sources.flights, FLIGHT_KEY), sources.dictionaries
    )
    invalid_reason = F.when(reduce(or_, basic_rules().values()), "invalid")
    flights = _materialize_with_reason(flights, schemas.FLIGHTS.names, invalid_reason)

    ranges = compute_flight_ranges(sources.tickets, sources.passes, sources.flights)
    if ranges.exist:
        tickets, passes = _validate_by_ranges(sources, flights, ranges)
    else:
        tickets, passes = _validate_by_joins(sources, flights)
    return {
        "flights_raw": flights,
        "ticket_flights": tickets,
        "boarding_passes": passes,
    }


def get_quarantine_table(warehouse: Warehouse, feed: str) -> Table:
    """Return the table that stores a feed's rejected rows unchanged, plus `feed` and `reason`."""
    quarantine_schema = schema(SOURCE_SCHEMAS[feed], feed=TEXT, reason=TEXT)
    return warehouse.table(TableSpec(f"quarantined_{feed}", quarantine_schema))


def quality_gated_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine duplicate, invalid and orphaned rows, load the rest, and count both by day.

    All tables are staged first. They are published only if the new mart's revenue and passenger
    totals reconcile exactly with the accepted rows (write-audit-publish).
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        for table in _stage_all(warehouse, Sources(spark, source_dir)):
            table.publish()
    rebuild_summaries(warehouse)

    loaded = union_labelled(
        "feed", {feed: warehouse.layers[feed].read() for feed in warehouse.raw}
    )
    stored = union_all(
        [
            loaded,
            *(get_quarantine_table(warehouse, feed).read() for feed in warehouse.raw),
        ]
    )
    verdict = F.coalesce("reason", F.lit(ACCEPTED)).alias("verdict")
    revenue = F.sum(F.when(F.col("feed") == "ticket_flights", F.col("amount")))
    return stored.groupBy(
        "feed", utc_day("received_at").alias("load_date"), verdict
    ).agg(F.count("*").alias("row_count"), to_money(revenue).alias("revenue"))


def _stage_all(warehouse: Warehouse, sources: Sources) -> list[StagedReload]:
    """Stage every table, reconcile the mart totals and return the tables in publish order."""
    validated = validate_feeds(sources)
    staged = []
    loads = []
    flights, tickets, passes = (
        _filter_accepted(df).select(*SOURCE_SCHEMAS[feed].names)
        for feed, df in validated.items()
    )

    def stage(feed: str, build_wide: Callable[[], DataFrame]) -> DataFrame:
        _, load = begin_bulk_load(warehouse, sources, feed)
        loads.append(load)
        staged.extend(_stage_feed(warehouse, feed, validated[feed], build_wide, load))
        return staged[-1].rows

    flights = stage(
        "flights_raw", partial(enrich_flights, flights, sources.dictionaries)
    )
    contributions = [
        capacity_share(flights),
        revenue_share(
            stage("ticket_flights", partial(widen_tickets, tickets, flights))
        ),
        traffic_share(
            stage("boarding_passes", partial(widen_passes, passes, tickets, flights))
        ),
    ]
    mart = warehouse.mart.stage_reload(fold(union_all(contributions)), loads)
    expected = [
        tickets.selectExpr("amount AS revenue"),
        passes.selectExpr("1 AS boarded_count"),
    ]
    require_matching_totals(mart.rows, union_all(expected))
    return [*staged, mart]


def _stage_feed(
    warehouse: Warehouse,
    feed: str,
    validated: DataFrame,
    build_wide: Callable[[], DataFrame],
    load: Load,
) -> list[StagedReload]:
    accepted = _filter_accepted(validated)
    rejected = validated.where(F.col("reason").isNotNull()).withColumn(
        "feed", F.lit(feed)
    )
    row_count = accepted.count()
    is_wide = RANGE_COLUMN in accepted.columns
    with (
        as_stored(accepted, row_count) if is_wide else nullcontext(build_wide())
    ) as wide:
        return run_concurrently(
            warehouse.spark,
            partial(get_quarantine_table(warehouse, feed).stage_reload, rejected),
            partial(warehouse.raw[feed].stage_reload, accepted, [load], row_count),
            partial(warehouse.layers[feed].stage_reload, wide, [load], row_count),
        )


def _validate_by_ranges(
    sources: Sources, flights: DataFrame, ranges: KeyRanges
) -> tuple[DataFrame, DataFrame]:
    """Validate tickets and passes, using one shuffle for both duplicate and parent checks."""

    def flag_duplicates_in_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        dedup_window = Window.partitionBy(*ranges.local(keys)).orderBy(
            *_dedup_order_columns(df, keys)
        )
        return ranges.place(df).withColumn(
            "is_repeat", F.row_number().over(dedup_window) > 1
        )

    def materialize_validated(wide: DataFrame, *columns: str) -> DataFrame:
        # Sort by flight so the denormalized flight columns compress well.
        return _materialize_with_reason(
            wide.sortWithinPartitions(*FLIGHT_KEY),
            [*columns, RANGE_COLUMN],
            _missing_parent_reason(),
        )

    enriched = enrich_flights(_filter_accepted(flights), sources.dictionaries)
    leg_keys = ranges.local(LEG_KEY)
    sales = flag_duplicates_in_ranges(sources.tickets, schemas.SALE.names)
    sales = lookup_flight(sales, _get_parent_keys(flights, FLIGHT_KEY), ranges)
    is_first = (
        F.row_number().over(Window.partitionBy(*leg_keys).orderBy(*SALE_ORDER)) == 1
    )
    sales = sales.withColumn("sets_fare", is_first & F.col("has_parent"))
    tickets = widen_tickets(sales, enriched, ranges)
    tickets = materialize_validated(tickets, *TICKETS_WIDE.schema.names, "sets_fare")

    fares = ranges.place(
        tickets.where("sets_fare").selectExpr(
            *LEG_KEY, *FARE_COLUMNS, "true AS has_parent"
        )
    )
    passes = flag_duplicates_in_ranges(sources.passes, LEG_KEY).join(
        fares.hint("shuffle_hash"), leg_keys, "left"
    )
    passes = with_ticket_flight(passes, enriched, ranges)
    return tickets, materialize_validated(passes, *BOARDINGS_WIDE.schema.names)


def _validate_by_joins(
    sources: Sources, flights: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate tickets and passes using skew-tolerant operations that can split any hot key."""
    tickets = _flag_duplicates(sources.tickets, schemas.SALE.names)
    parents = _get_parent_keys(flights, FLIGHT_KEY)
    tickets = salted_lookup(
        tickets, parents, FLIGHT_KEY, ["place"], sized_by=sources.tickets
    )
    tickets = _materialize_with_reason(
        tickets, schemas.TICKETS.names, _missing_parent_reason()
    )

    passes = aligned_lookup(
        _flag_duplicates(sources.passes, LEG_KEY),
        _get_parent_keys(tickets, LEG_KEY),
        LEG_KEY,
    )
    return tickets, _materialize_with_reason(
        passes, schemas.PASSES.names, _missing_parent_reason()
    )


def _dedup_order_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in dict.fromkeys(["received_at", *df.columns]) if name not in keys
    ]


def _missing_parent_reason() -> Column:
    return F.when(F.col("has_parent").isNull(), "no_parent")


def _flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set `is_repeat` on all but the first row per key, breaking ties by file position (`place`)."""
    order_columns = _dedup_order_columns(df, keys)
    row_id = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    with_row_id = df.withColumn("place", row_id)
    first_row_id = F.min(F.struct(*order_columns, "place"))["place"].alias(
        "first_place"
    )
    joined = aligned_lookup(
        with_row_id, with_row_id.groupBy(*keys).agg(first_row_id), keys
    )
    return joined.withColumn("is_repeat", F.col("place") != F.col("first_place"))


def _materialize_with_reason(
    df: DataFrame, columns: Sequence[str], other_reason: Column
) -> DataFrame:
    reason = F.when(F.col("is_repeat"), "repeat").otherwise(other_reason)
    with default_settings(df.sparkSession, TABLE_SETTINGS):
        return materialize(df.select(*columns, reason.alias("reason")))


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def _get_parent_keys(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _filter_accepted(validated)
        .select(*keys)
        .distinct()
        .withColumn("has_parent", F.lit(True))
    )
