"""Flight enrichment: departure date, distance and available seat-kilometres (ASK)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import iso_weekday, utc_day, utc_hour, zone_or_utc
from skytally.functions.geodesy import with_distance_km
from skytally.operators.keyed import first_per_key
from skytally.plans.dictionaries import with_aircraft, with_airport
from skytally.plans.keys import FLIGHT_KEY, ROUTE_KEY
from skytally.sources import schemas
from skytally.sources.feeds import Dictionaries


def normalize_flights(flights_raw: DataFrame) -> DataFrame:
    """Add the UTC `departure_date` and replace a null aircraft code with ''."""
    return flights_raw.withColumns(
        {
            "aircraft_code": F.coalesce("aircraft_code", F.lit("")),
            "departure_date": utc_day("scheduled_departure"),
        }
    )


def with_route_distance(
    routes: DataFrame, airports: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Add `distance_km`. An unknown airport defaults to longitude 0, latitude 0."""
    start = ("_lon1", "_lat1")
    end = ("_lon2", "_lat2")
    for code_column, (lon, lat) in zip(ROUTE_KEY, (start, end)):
        routes = with_airport(
            routes, airports, code_column, {lon: "longitude", lat: "latitude"}, as_of
        )
    return with_distance_km(routes.fillna(0, [*start, *end]), start, end).drop(
        *start, *end
    )


def with_local_departure(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the scheduled `local_weekday` and `local_hour`, using UTC if the time zone is unknown."""
    timezones = airports.withColumn("timezone", zone_or_utc(F.col("timezone")))
    with_timezone = with_airport(
        flights, timezones, "departure_airport", {"_zone": "timezone"}
    )
    local_time = F.from_utc_timestamp(
        "scheduled_departure", F.coalesce("_zone", F.lit("UTC"))
    )
    local_columns = {
        "local_weekday": iso_weekday(utc_day(local_time)),
        "local_hour": utc_hour(local_time),
    }
    return with_timezone.withColumns(local_columns).drop("_zone")


def with_distance_and_ask(
    df: DataFrame, dictionaries: Dictionaries, as_of: str | None = None
) -> DataFrame:
    """Add `distance_km` and the per-flight `ask` (seats times distance).

    An unknown aircraft counts as zero seats. With `as_of`, the dictionaries must hold validity
    periods and are looked up as of the timestamp in that column.
    """
    df = with_route_distance(df, dictionaries.airports, as_of)
    df = with_aircraft(df, dictionaries.aircrafts, "capacity", as_of=as_of)
    return df.withColumn("ask", F.zeroifnull("capacity") * F.col("distance_km")).drop(
        "capacity"
    )


def enrich_flights(
    flights_raw: DataFrame, dictionaries: Dictionaries, as_of: str | None = None
) -> DataFrame:
    """Add `departure_date`, `distance_km` and `ask` to every source row, cancelled or not."""
    return with_distance_and_ask(normalize_flights(flights_raw), dictionaries, as_of)


def deduplicate_flights(
    flights: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Keep the first row received per flight id, breaking ties by the source columns in order."""
    return first_per_key(flights, keys, ["received_at", *schemas.FLIGHTS.names])


def build_timetable(flights_raw: DataFrame) -> DataFrame:
    """Return one row per flight id with `departure_date`, for jobs that need no dictionary."""
    return normalize_flights(deduplicate_flights(flights_raw)).drop("received_at")
