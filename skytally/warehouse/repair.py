"""Repair wide rows whose parent flight or ticket was inserted, updated or deleted after the write.

Candidate rows are rejoined to their parents, and only month partitions with changed rows are
rewritten. For late-arriving parents, that is only partition 197001. A repair updates two tables
in three steps:

1. Write the mart corrections to a journal.
2. Commit the corrected rows to the wide table.
3. Apply the journal to the mart.

A repair that fails before step 2 leaves both tables unchanged. One that fails after it is completed
by the next repair, which starts by replaying step 3. Repairs are numbered like streaming batches,
so each one's corrections are applied to the mart only once.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import EPOCH_DAY, EPOCH_MONTH
from skytally.functions.kpis import to_money
from skytally.operators.joins import MAX_BROADCAST_KEYS, KeyFilter
from skytally.operators.ranges import RANGE_COLUMN, as_stored
from skytally.operators.skew import task_count
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY, MART_KEY
from skytally.plans.mart import has_any_measure, to_partial_rows
from skytally.plans.wide import (
    FARE_COLUMNS,
    compute_flight_ranges,
    find_affected_pass_keys,
    unknown_flight_defaults,
    widen_passes,
    widen_passes_on_arrival,
    widen_tickets,
    widen_tickets_on_arrival,
)
from skytally.session import TABLE_SETTINGS, default_settings
from skytally.sources.feeds import Sources
from skytally.sources.schemas import LONG, schema
from skytally.sources.scratch import materialize
from skytally.sources.tables import Load, Table, TableSpec, get_partition_months
from skytally.warehouse.layout import MART, Warehouse
from skytally.warehouse.mart import add_to_mart, attach_mart
from skytally.warehouse.parents import StoredParents
from skytally.warehouse.refresh import refresh_flights, refresh_tickets, reload_feed

_JOURNAL_COLUMNS = schema(MART.schema, rows_change=LONG)


def repair_tickets(warehouse: Warehouse, updates: DataFrame | None = None) -> DataFrame:
    """Rejoin stored tickets to their current flight rows and return the mart corrections.

    Covers tickets with a flight id in `updates`, or tickets with no matching flight if it is None.
    """

    def widen(tickets: DataFrame, parents: StoredParents) -> DataFrame:
        return widen_tickets(
            tickets, parents.flights(), parents.ranges(parents.flights())
        )

    wide_table = warehouse.tickets_wide
    candidates = _find_repair_candidates(warehouse, wide_table, updates)
    revenue = to_money(F.sum(F.col("sign") * F.col("amount")))
    parent_columns = list(unknown_flight_defaults())
    journal = _repair(
        warehouse,
        wide_table,
        candidates,
        FLIGHT_KEY,
        parent_columns,
        widen,
        revenue=revenue,
    )
    return journal.select(
        *MART_KEY, "rows_change", F.col("revenue").alias("revenue_change")
    )


def repair_passes(warehouse: Warehouse, updates: DataFrame | None = None) -> DataFrame:
    """Rejoin stored passes to their current ticket and flight rows, as in `repair_tickets`."""
    return _repair_passes(
        warehouse, _find_repair_candidates(warehouse, warehouse.boardings_wide, updates)
    )


def repair_passes_after_sales(
    warehouse: Warehouse, new_tickets: DataFrame
) -> DataFrame:
    """Repair the boarding passes affected by newly stored ticket rows.

    A batch references many boarded flights but changes few of their passes. Those are identified
    from keys and fares alone, and only they and their tickets are rejoined. If at least a quarter
    of the passes still lack a parent, this pruning would save little, so all are rejoined.
    """
    passes = _find_repair_candidates(warehouse, warehouse.boardings_wide, new_tickets)
    parents = StoredParents(warehouse, passes)
    if (
        4 * passes.where(F.col("departure_date") == EPOCH_DAY).count()
        >= parents.child_rows
    ):
        return _repair_passes(warehouse, passes)
    sales = parents.of_these_flights(new_tickets)
    matched_passes = KeyFilter(sales, "ticket_no")(passes)
    affected_keys = materialize(
        find_affected_pass_keys(matched_passes, sales, parents.ranges(sales))
    )
    filter_affected = KeyFilter(affected_keys, "ticket_no").exactly
    return _repair_passes(warehouse, filter_affected(passes), filter_affected)


def late_flight_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair tickets with a late-arriving flight row; return row count and revenue deltas per key.

    If the wide tickets table is missing, it is first built by joining each ticket as of receipt.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.tickets_wide.exists():
        widen = partial(
            widen_tickets_on_arrival, flights=refresh_flights(warehouse, sources)
        )
        reload_feed(warehouse, sources, "ticket_flights", widen)
    attach_mart(warehouse)
    return repair_tickets(warehouse)


def late_ticket_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair passes with a late-arriving ticket or flight row; return traffic deltas per key.

    If the wide boardings table is missing, it is first built by joining each pass as of receipt.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.boardings_wide.exists():
        flights = refresh_flights(warehouse, sources)
        refresh_tickets(warehouse, sources, flights)
        widen = partial(
            widen_passes_on_arrival, tickets=sources.tickets, flights=flights
        )
        reload_feed(warehouse, sources, "boarding_passes", widen)
    attach_mart(warehouse)
    return repair_passes(warehouse)


def _repair_passes(
    warehouse: Warehouse,
    candidates: DataFrame,
    filter_tickets: Callable[[DataFrame], DataFrame] = lambda tickets: tickets,
) -> DataFrame:
    """Repair the candidate passes against the stored tickets selected by `filter_tickets`."""

    def widen(passes: DataFrame, parents: StoredParents) -> DataFrame:
        tickets = filter_tickets(parents.tickets())
        flights = parents.flights()
        return widen_passes(passes, tickets, flights, parents.ranges(tickets, flights))

    wide_table = warehouse.boardings_wide
    traffic = {
        "boarded_count": F.sum("sign"),
        "rpk": F.sum(F.col("sign") * F.col("distance_km")),
    }
    journal = _repair(
        warehouse,
        wide_table,
        candidates,
        LEG_KEY,
        [*FARE_COLUMNS, *unknown_flight_defaults()],
        widen,
        **traffic,
    )
    return journal.select(*MART_KEY, "rows_change", F.col("rpk").alias("rpk_change"))


def _repair(
    warehouse: Warehouse,
    wide_table: Table,
    candidates: DataFrame,
    join_keys: Sequence[str],
    parent_columns: Sequence[str],
    widen: Callable[[DataFrame, StoredParents], DataFrame],
    **measures: Column,
) -> DataFrame:
    """Run the three repair steps on the candidate rows and return the journal.

    `widen` looks up `parent_columns` by `join_keys`. Each changed row contributes twice to the
    `measures` aggregates: with `sign` -1 under its old mart key, and +1 under its new one.
    """
    writer = f"{wide_table.spec.name}_repair"
    journal = warehouse.table(TableSpec(writer, _JOURNAL_COLUMNS))
    if last_load := wide_table.last_load(writer):
        add_to_mart(warehouse, journal.read(), last_load)

    version = wide_table.version()
    parents = StoredParents(warehouse, candidates)
    if not parents.child_rows:
        return journal.read().limit(0)
    rejoined = widen(
        candidates.withColumn("before", F.struct(*parent_columns)).drop(
            *parent_columns
        ),
        parents,
    )
    with default_settings(rejoined.sparkSession, TABLE_SETTINGS):
        new_rows = materialize(
            rejoined.where(F.col("before") != F.struct(*parent_columns)).drop(
                RANGE_COLUMN
            )
        )
    old_rows = new_rows.drop(*parent_columns).select("*", "before.*")
    if not (months := get_partition_months(old_rows)):
        return journal.read().limit(0)

    load = Load(writer, version)
    stored = wide_table.read(months, load_time=True)
    corrections = journal.replace(_compute_corrections(old_rows, new_rows, measures))
    row_count = stored.count()
    outdated = old_rows.select(*join_keys, *parent_columns)
    with _corrected_months(
        stored, row_count, outdated, new_rows.drop("before"), join_keys[0]
    ) as rows:
        wide_table.replace(
            rows, months, [load], expect_rows=row_count, if_version=version
        )
    add_to_mart(warehouse, corrections, load)
    return corrections


def _corrected_months(
    stored: DataFrame,
    row_count: int,
    outdated: DataFrame,
    corrected: DataFrame,
    join_key: str,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for the `_replace_outdated_rows` result; write it inside the block.

    If few of the `row_count` rows change, rows whose integer `join_key` matches no outdated row
    are rewritten without a shuffle.
    """
    is_large = task_count(stored.sparkSession, row_count) > 1
    if not is_large or outdated.count() > min(row_count // 4, MAX_BROADCAST_KEYS):
        return nullcontext(_replace_outdated_rows(stored, outdated, corrected))
    affected_keys = F.broadcast(outdated.select(join_key).distinct())
    changed = _replace_outdated_rows(
        stored.join(affected_keys, join_key, "semi"), outdated, corrected
    ).drop(RANGE_COLUMN)
    return as_stored(
        stored.join(affected_keys, join_key, "anti").unionByName(changed), row_count
    )


def _replace_outdated_rows(
    stored: DataFrame, outdated: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Return `stored` with the rows matching `outdated` replaced by `corrected`."""
    ranges = compute_flight_ranges(stored)
    delete_markers = ranges.place(outdated).distinct().withColumn("gone", F.lit(True))
    # Spark would push an anti join below the range partitioning and shuffle the stored rows twice.
    marked = ranges.place(stored).join(
        delete_markers, ranges.local(outdated.columns), "left"
    )
    unchanged = marked.where(F.col("gone").isNull()).drop("gone")
    return unchanged.unionByName(ranges.place(corrected))


def _compute_corrections(
    old_rows: DataFrame, new_rows: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    signed_rows = old_rows.withColumn("sign", F.lit(-1)).unionByName(
        new_rows.withColumn("sign", F.lit(1))
    )
    agg_exprs = (expr.alias(name) for name, expr in measures.items())
    deltas = signed_rows.groupBy(*MART_KEY).agg(
        F.sum("sign").alias("rows_change"), *agg_exprs
    )
    measure_columns = {name: F.col(name) for name in measures}
    rows = to_partial_rows(deltas, [*MART_KEY, "rows_change"], **measure_columns)
    return rows.where((F.col("rows_change") != 0) | has_any_measure())


def _find_repair_candidates(
    warehouse: Warehouse, wide_table: Table, updates: DataFrame | None
) -> DataFrame:
    if updates is not None:
        parents = StoredParents(warehouse, updates)
        return parents.of_these_flights.exactly(parents.on_their_days(wide_table))
    has_no_flight = reduce(
        and_,
        (F.col(name) == default for name, default in unknown_flight_defaults().items()),
    )
    return wide_table.read([EPOCH_MONTH], load_time=True).where(has_no_flight)
