"""Ad-hoc timetable search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.defaults import REPORT_WINDOW
from skytally.functions.dates import DateWindow
from skytally.functions.kpis import route_label
from skytally.sources.feeds import Sources


def flight_search(
    spark: SparkSession,
    source_dir: str,
    window: DateWindow = REPORT_WINDOW,
    name_contains: str = "International",
) -> DataFrame:
    """Find flights in `window` whose departure airport name contains `name_contains`.

    Only includes flights with an aircraft assigned and a scheduled arrival after departure.
    """
    sources = Sources(spark, source_dir)
    airports = sources.airports.where(F.col("airport_name").contains(name_contains))
    flights = sources.flights.where(
        window.holds_instant("scheduled_departure")
        & F.col("aircraft_code").isNotNull()
        & (F.col("scheduled_arrival") > F.col("scheduled_departure"))
    )
    return flights.join(
        airports, F.col("departure_airport") == F.col("airport_code")
    ).select(
        "flight_id",
        "flight_no",
        route_label().alias("route"),
        "airport_name",
        "scheduled_departure",
        "aircraft_code",
    )
