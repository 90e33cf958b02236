"""Wide tables: tickets and boarding passes denormalized with their parents' attributes.

Every input row is preserved exactly once. Parents are deduplicated to their first received row, and
missing parents default to empty codes, zeros and 1970-01-01. Revenue with no matching flight
therefore stays in the mart but is excluded from reports on real dates.

Wide rows duplicate the flight's `ask`, and passes the ticket's `amount`. Never sum those copies.

Large loads are range-partitioned by flight id for the parent joins and keep `RANGE_COLUMN` so the
write can reuse that partitioning. Rows are then shuffled only once, before the parent columns are
added. If a load is already stored in runs of flight ids, only the flights are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import EPOCH_DAY, utc_midnight
from skytally.operators.joins import (
    aligned_lookup,
    lookup_join,
    colocated_lookup_join,
    never_broadcast,
    salted_lookup,
)
from skytally.operators.keyed import first_per_key, last_per_key
from skytally.operators.ranges import RANGE_COLUMN, KeyRanges, KeyRuns, KeyPartitioning
from skytally.plans.flights import deduplicate_flights
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY
from skytally.sources.schemas import PRICE

# Deduplication order for sales: keep the first row per ticket and flight.
SALE_ORDER = ("received_at", "flight_no", "fare_conditions", "amount")
# Deduplication order for boarding passes: keep the last row per ticket and flight.
PASS_ORDER = ("received_at", "boarding_no", "seat_no")
# Ticket columns copied to a wide boarding pass.
FARE_COLUMNS = ("fare_conditions", "amount")


def unknown_flight_defaults() -> dict[str, Column]:
    """Return the default flight attributes for a wide row with no matching flight."""
    return {
        "scheduled_departure": utc_midnight(EPOCH_DAY),
        "scheduled_arrival": utc_midnight(EPOCH_DAY),
        "departure_airport": F.lit(""),
        "arrival_airport": F.lit(""),
        "aircraft_code": F.lit(""),
        "departure_date": F.lit(EPOCH_DAY),
        "distance_km": F.lit(0.0),
        "ask": F.lit(0.0),
    }


def compute_flight_ranges(df: DataFrame, *parents: DataFrame) -> KeyRanges:
    """Return the flight id ranges used to co-partition `df` with its parents."""
    return KeyRanges("flight_id", df, *parents)


def lookup_flight(
    df: DataFrame, parents: DataFrame, ranges: KeyPartitioning
) -> DataFrame:
    """Left join to a lookup with one row per flight, salting skewed flights by ticket."""
    if not ranges.exist:
        salt_columns = ["ticket_no", "received_at"]
        return salted_lookup(
            df, parents, FLIGHT_KEY, salt_columns, sized_by=ranges.crowds
        )
    # Each range has a bounded number of flights, so use a shuffle hash join to avoid a sort.
    parents = ranges.place(parents).hint("shuffle_hash")
    return ranges.place(df).join(parents, ranges.local(FLIGHT_KEY), "left")


def with_flight(
    df: DataFrame,
    flights: DataFrame,
    is_linked: Column | None = None,
    ranges: KeyPartitioning | None = None,
) -> DataFrame:
    """Add flight attributes by `flight_id`; unmatched rows or rows failing `is_linked` get defaults.

    Pass `ranges` when `df` may be as large as a full feed.
    """
    defaults = {
        name: value
        for name, value in unknown_flight_defaults().items()
        if name in flights.columns
    }
    if ranges is None:
        joined = lookup_join(
            df, deduplicate_flights(flights).select(*FLIGHT_KEY, *defaults), FLIGHT_KEY
        )
    else:
        df = ranges.place(df)
        join_keys = ranges.local(FLIGHT_KEY)
        parents = deduplicate_flights(
            ranges.place(flights.drop(RANGE_COLUMN)), join_keys
        )
        joined = lookup_flight(df, parents.select(*join_keys, *defaults), ranges)
    is_linked = F.lit(True) if is_linked is None else is_linked
    flight_columns = (
        F.coalesce(F.when(is_linked, F.col(name)), value).alias(name)
        for name, value in defaults.items()
    )
    return joined.select(*df.columns, *flight_columns)


def deduplicate_sales(tickets: DataFrame) -> DataFrame:
    """Keep the first received row per flight and ticket."""
    return first_per_key(tickets, LEG_KEY, SALE_ORDER)


def get_latest_passes(passes: DataFrame) -> DataFrame:
    """Return the latest boarding pass per flight and ticket."""
    return last_per_key(passes.select(*LEG_KEY, *PASS_ORDER), LEG_KEY, PASS_ORDER)


def widen_tickets(
    tickets: DataFrame, flights: DataFrame, ranges: KeyPartitioning | None = None
) -> DataFrame:
    """Enrich each ticket row with its flight's schedule, airports, aircraft, distance and ASK."""
    return with_flight(
        tickets, flights, ranges=ranges or compute_flight_ranges(tickets, flights)
    )


def widen_passes(
    passes: DataFrame,
    tickets: DataFrame,
    flights: DataFrame,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Enrich each boarding pass row with its ticket's fare and flight attributes.

    The flight is resolved through the ticket, so a pass without a ticket has no flight either.
    """
    ranges = ranges or compute_flight_ranges(passes, tickets, flights)
    return with_ticket_flight(
        _with_sale(passes, tickets, ranges, *FARE_COLUMNS), flights, ranges
    )


def widen_colocated_passes(
    passes: DataFrame,
    tickets: DataFrame,
    flights: DataFrame,
    runs: KeyRuns | None = None,
) -> DataFrame:
    """Compute `widen_passes` for co-located passes and tickets, without shuffling the tickets.

    If the key `runs` of the passes are given, the passes are not shuffled either.
    """
    if RANGE_COLUMN in passes.columns:
        joined = colocated_lookup_join(
            passes, tickets, [*LEG_KEY, RANGE_COLUMN], FARE_COLUMNS, SALE_ORDER
        )
        if runs:
            return with_ticket_flight(joined, flights, runs)
        return with_ticket_flight(
            joined.drop(RANGE_COLUMN), flights, compute_flight_ranges(passes, flights)
        )
    ranges = compute_flight_ranges(passes, flights)
    fares = deduplicate_sales(tickets).select(*LEG_KEY, *FARE_COLUMNS)
    with_fares = aligned_lookup(passes, fares, LEG_KEY, ranges.crowds)
    return with_ticket_flight(with_fares, flights, ranges)


def with_ticket_flight(
    passes: DataFrame, flights: DataFrame, ranges: KeyPartitioning
) -> DataFrame:
    """Add flight attributes to passes joined to fares; null fares (no ticket) get defaults."""
    has_ticket = F.col("amount").isNotNull()
    return with_flight(passes, flights, has_ticket, ranges).withColumns(
        _fare_columns_or_defaults(has_ticket)
    )


def widen_tickets_on_arrival(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute `widen_tickets` as of each row's `received_at`, ignoring late-arriving flights."""
    return _with_flight_as_of_arrival(
        tickets, flights, F.lit(True), compute_flight_ranges(tickets, flights)
    )


def widen_passes_on_arrival(
    passes: DataFrame, tickets: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute `widen_passes` as of each row's `received_at`, ignoring late-arriving parents."""
    ranges = compute_flight_ranges(passes, tickets, flights)
    with_fares = _with_sale(
        passes, tickets, ranges, *FARE_COLUMNS, "received_at AS _sold_at"
    )
    has_ticket = F.col("_sold_at") <= F.col("received_at")
    wide = _with_flight_as_of_arrival(with_fares, flights, has_ticket, ranges)
    return wide.withColumns(_fare_columns_or_defaults(has_ticket)).drop("_sold_at")


def find_affected_pass_keys(
    passes: DataFrame, new_tickets: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Return the keys of the wide passes that `new_tickets` may change.

    Only the first new row per leg can survive deduplication. If its fare matches the pass's current
    fare and the pass already has a matching flight, the result is the same whichever row is kept.
    """
    current = passes.select(
        *LEG_KEY, "departure_date", F.struct(*FARE_COLUMNS).alias("_shown")
    )
    candidates = _with_sale(
        current, new_tickets, ranges, *FARE_COLUMNS, "true AS _sold"
    )
    may_change = (F.col("_shown") != F.struct(*FARE_COLUMNS)) | (
        F.col("departure_date") == EPOCH_DAY
    )
    return candidates.where(F.col("_sold") & may_change).select(*LEG_KEY)


def _with_sale(
    passes: DataFrame, tickets: DataFrame, ranges: KeyRanges, *sale_exprs: str
) -> DataFrame:
    join_keys = ranges.local(LEG_KEY)
    sales = first_per_key(ranges.place(tickets), join_keys, SALE_ORDER).selectExpr(
        *join_keys, *sale_exprs
    )
    if ranges.exist:
        return ranges.place(passes).join(never_broadcast(sales), join_keys, "left")
    return aligned_lookup(passes, sales, join_keys, ranges.crowds)


def _with_flight_as_of_arrival(
    df: DataFrame, flights: DataFrame, is_linked: Column, ranges: KeyRanges
) -> DataFrame:
    first_seen = flights.groupBy(*FLIGHT_KEY).agg(
        F.min("received_at").alias("_known_at")
    )
    is_flight_known = is_linked & (F.col("_known_at") <= F.col("received_at"))
    joined = lookup_flight(df, first_seen, ranges)
    return with_flight(joined, flights, is_flight_known, ranges).drop("_known_at")


def _fare_columns_or_defaults(has_ticket: Column) -> dict[str, Column]:
    return {
        "fare_conditions": F.when(has_ticket, F.col("fare_conditions")).otherwise(""),
        "amount": F.when(has_ticket, F.col("amount")).otherwise(F.lit(0).cast(PRICE)),
    }
