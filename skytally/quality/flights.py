"""Validation rules that flight rows must pass for the metrics to be reliable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally.functions.dates import utc_day
from skytally.operators.joins import lookup_join
from skytally.plans.dictionaries import with_aircraft, with_airport
from skytally.plans.flights import with_route_distance
from skytally.plans.keys import FLIGHT_KEY, STATUS_KEY
from skytally.sources import schemas
from skytally.sources.feeds import Dictionaries, Sources
from skytally.sources.schemas import TEXT, schema
from skytally.sources.tables import TableSpec
from skytally.warehouse.layout import Warehouse

INVALID_FLIGHTS = TableSpec(
    "invalid_flights", schema(schemas.FLIGHTS, broken_rules=ArrayType(TEXT)), FLIGHT_KEY
)


def with_dictionary_lookups(
    flights_raw: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Add the columns `basic_rules` requires: `airports_listed` and the aircraft's `range_km`."""
    airports = dictionaries.airports
    df = with_aircraft(flights_raw, dictionaries.aircrafts, "range_km")
    df = with_airport(
        df, airports, "departure_airport", {"listed_start": "airport_code"}
    )
    df = with_airport(df, airports, "arrival_airport", {"listed_end": "airport_code"})
    airports_listed = (
        F.col("listed_start").isNotNull() & F.col("listed_end").isNotNull()
    )
    return df.withColumn("airports_listed", airports_listed).drop(
        "listed_start", "listed_end"
    )


def basic_rules() -> dict[str, Column]:
    """Map each row-level rule name to a predicate that is true when a flight violates it."""
    return {
        "no_aircraft": F.col("aircraft_code").isNull(),
        "unknown_aircraft": F.col("aircraft_code").isNotNull()
        & F.col("range_km").isNull(),
        "unknown_airport": ~F.col("airports_listed"),
        "same_airport": F.col("departure_airport") == F.col("arrival_airport"),
        "bad_times": F.col("scheduled_arrival") <= F.col("scheduled_departure"),
    }


def find_invalid_flights(
    flights_raw: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return source rows that fail validation, listing the violated rules in `broken_rules`."""
    flights = flights_raw.withColumn("departure_date", utc_day("scheduled_departure"))
    payload = F.struct("flight_no", *schemas.SCHEDULE.names)
    df = lookup_join(
        flights,
        _find_conflicting_keys(flights, FLIGHT_KEY, payload, "conflicting_id"),
        FLIGHT_KEY,
    )
    shared_numbers = _find_conflicting_keys(
        flights, STATUS_KEY, F.col("flight_id"), "shared_number"
    )
    df = lookup_join(df, shared_numbers, STATUS_KEY)
    df = with_dictionary_lookups(
        with_route_distance(df, dictionaries.airports), dictionaries
    )

    rules = basic_rules() | {
        "beyond_range": F.col("airports_listed")
        & (F.col("distance_km") > F.col("range_km")),
        "conflicting_id": F.col("conflicting_id"),
        "shared_number": F.col("shared_number"),
    }
    violations = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in rules.items()))
    )
    validated = df.select(*schemas.FLIGHTS.names, violations.alias("broken_rules"))
    return validated.where(F.size("broken_rules") > 0)


def _find_conflicting_keys(
    df: DataFrame, keys: tuple[str, ...], value: Column, flag: str
) -> DataFrame:
    """Return keys with more than one distinct `value`, with the `flag` column set to true."""
    return df.groupBy(*keys).agg((F.min(value) < F.max(value)).alias(flag)).where(flag)


def flight_validation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store flights that fail validation and return row counts per flight id and violated rule."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    invalid_flights = find_invalid_flights(sources.flights, sources.dictionaries)
    stored = warehouse.table(INVALID_FLIGHTS).replace(invalid_flights)
    violations = stored.select("flight_id", F.explode("broken_rules").alias("rule"))
    return violations.groupBy("flight_id", "rule").agg(F.count("*").alias("row_count"))
