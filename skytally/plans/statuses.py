"""Current and historical flight statuses derived from the status log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import minutes_between, utc_day
from skytally.functions.punctuality import is_cancelled
from skytally.operators.keyed import last_per_key
from skytally.operators.ordered import ordered_groups
from skytally.operators.skew import repartition_for_grouping
from skytally.plans.flights import build_timetable
from skytally.plans.keys import FLIGHT_KEY, STATUS_KEY
from skytally.sources import schemas

# Order versions by update time, then received time; the other columns break ties deterministically.
VERSION_ORDER = ("updated_at", "received_at", *schemas.STATUS.names)


def with_departure_date(statuses: DataFrame) -> DataFrame:
    """Add `departure_date`, the UTC date of each status version's scheduled departure."""
    return statuses.withColumn("departure_date", utc_day("scheduled_departure"))


def newest_per_service(statuses: DataFrame) -> DataFrame:
    """Return the latest status row per flight number and departure date."""
    return last_per_key(with_departure_date(statuses), STATUS_KEY, VERSION_ORDER)


def get_latest_statuses_from_log(statuses: DataFrame) -> DataFrame:
    """Compute `newest_per_service` for a full log, repartitioning to bound each task's sort."""
    versions = repartition_for_grouping(with_departure_date(statuses), STATUS_KEY)
    return last_per_key(versions, STATUS_KEY, VERSION_ORDER)


def get_latest_status_per_flight(statuses: DataFrame) -> DataFrame:
    """Return the latest status row per flight id."""
    return last_per_key(statuses, FLIGHT_KEY, VERSION_ORDER)


def with_delays(flights: DataFrame) -> DataFrame:
    """Add both delays in minutes, `cancelled` and `flown` to flights with status columns."""
    return flights.withColumns(
        {
            "departure_delay": minutes_between(
                "scheduled_departure", "actual_departure"
            ),
            "arrival_delay": minutes_between("scheduled_arrival", "actual_arrival"),
            "cancelled": is_cancelled(),
            "flown": F.col("actual_departure").isNotNull() & ~is_cancelled(),
        }
    )


def get_status_facts(statuses: DataFrame) -> DataFrame:
    """Return the latest status and its actual departure and arrival times per flight id."""
    latest = get_latest_status_per_flight(statuses)
    return latest.select(*FLIGHT_KEY, "status", "actual_departure", "actual_arrival")


def build_flight_outcomes(flights_raw: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per flight id with its latest status, if any, and its delays."""
    flights, versions = (
        repartition_for_grouping(feed, FLIGHT_KEY) for feed in (flights_raw, statuses)
    )
    return with_delays(
        build_timetable(flights).join(get_status_facts(versions), "flight_id", "left")
    )


def build_status_periods(statuses: DataFrame) -> DataFrame:
    """Build each flight's SCD Type 2 status history, with no gaps or overlaps between periods."""
    versions = last_per_key(statuses, [*FLIGHT_KEY, "updated_at"], VERSION_ORDER)
    status_changed = ~F.col("status").eqNullSafe(F.col("before.status"))
    numbered = (
        ordered_groups(versions, FLIGHT_KEY, ["updated_at"], sized_by=statuses)
        .previous("before", ["status"])
        .running_sum("period_no", status_changed.cast("int"))
        .rows
    )
    periods = numbered.groupBy(*FLIGHT_KEY, "period_no", "status").agg(
        F.min("updated_at").alias("valid_from"), F.count("*").alias("versions")
    )
    periods_with_sort_key = periods.withColumn("age", -F.col("period_no"))
    latest_first = ordered_groups(
        periods_with_sort_key, FLIGHT_KEY, ["age"], sized_by=statuses
    )
    return latest_first.previous("next", ["valid_from"]).rows.select(
        *FLIGHT_KEY,
        F.col("period_no").cast("int"),
        "status",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        "versions",
    )
