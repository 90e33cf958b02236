"""Key uniqueness and referential integrity audits for the source feeds."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.dates import utc_day
from skytally.operators.joins import aligned_lookup, salted_lookup, union_labelled
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY, STATUS_KEY
from skytally.plans.statuses import with_departure_date
from skytally.plans.wide import get_latest_passes
from skytally.sources.feeds import Sources

_lookup_salted_by_arrival = partial(salted_lookup, spread_by=["received_at"])


def audit_referential_integrity(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[
        [DataFrame, DataFrame, Sequence[str]], DataFrame
    ] = _lookup_salted_by_arrival,
) -> DataFrame:
    """Count child rows with a missing or late-arriving parent per load date."""
    first_seen = parents.groupBy(*keys).agg(F.min("received_at").alias("parent_at"))
    is_early = F.col("received_at") < F.col("parent_at")
    wait_seconds = F.expr(
        "(unix_micros(parent_at) - unix_micros(received_at)) div 1000000"
    )
    by_date = join_fn(children, first_seen, keys).groupBy(
        utc_day("received_at").alias("load_date")
    )
    return by_date.agg(
        F.count("*").alias("child_rows"),
        F.count_if(F.col("parent_at").isNull()).alias("missing"),
        F.count_if(is_early).alias("early"),
        F.max(F.when(is_early, wait_seconds)).alias("max_wait_seconds"),
    )


def audit_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a feed's duplicate and conflicting keys.

    Payloads are compared on every column except `received_at`.
    """
    payload_columns = [name for name in df.columns if name != "received_at"]
    per_payload = df.groupBy(*payload_columns).agg(
        F.count("*").alias("rows"), F.count_distinct("received_at").alias("deliveries")
    )
    per_key = per_payload.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("contents"),
    )
    return per_key.agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.sum(F.col("rows") - F.col("deliveries")).alias("exact_repeats"),
        F.sum(F.col("deliveries") - F.col("contents")).alias("resent"),
        F.count_if(F.col("contents") > 1).alias("conflicting_keys"),
        F.max("rows").alias("max_rows_per_key"),
    ).fillna(0)


def find_seat_conflicts(passes: DataFrame) -> DataFrame:
    """Return seats assigned to multiple tickets on a flight, using each ticket's latest pass."""
    latest_passes = get_latest_passes(passes).withColumn(
        "seat", F.upper(F.trim("seat_no"))
    )
    by_seat = latest_passes.where(F.col("seat") != "").groupBy("flight_id", "seat")
    return by_seat.agg(
        F.count("*").alias("tickets"),
        F.min("ticket_no").alias("first_ticket"),
        F.max("ticket_no").alias("last_ticket"),
    ).where(F.col("tickets") > 1)


def parent_link_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the feeds for rows whose parent flight or ticket is missing or arrived late."""
    sources = Sources(spark, source_dir)
    audits = {
        "status_flight": audit_referential_integrity(
            sources.statuses, sources.flights, FLIGHT_KEY
        ),
        "ticket_flight": audit_referential_integrity(
            sources.tickets, sources.flights, FLIGHT_KEY
        ),
        "pass_ticket": audit_referential_integrity(
            sources.passes, sources.tickets, LEG_KEY, aligned_lookup
        ),
    }
    return union_labelled("link", audits)


def repeated_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each feed's key uniqueness, separating duplicate deliveries from conflicting rows."""
    sources = Sources(spark, source_dir)
    audits = {
        "flights_raw": audit_key_uniqueness(sources.flights, FLIGHT_KEY),
        "flight_statuses": audit_key_uniqueness(
            with_departure_date(sources.statuses), [*STATUS_KEY, "updated_at"]
        ),
        "ticket_flights": audit_key_uniqueness(sources.tickets, LEG_KEY),
        "boarding_passes": audit_key_uniqueness(sources.passes, LEG_KEY),
    }
    return union_labelled("table_name", audits)


def seat_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report seats assigned to more than one passenger on a flight."""
    return find_seat_conflicts(Sources(spark, source_dir).passes)
