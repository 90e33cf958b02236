"""Warehouse table definitions: raw tables, wide tables, the mart and its summaries."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.dates import DateWindow
from skytally.plans.keys import FLIGHT_KEY, LEG_KEY, MART_KEY, ROLLUP_KEY, STATUS_KEY
from skytally.plans.mart import fold
from skytally.plans.statuses import newest_per_service
from skytally.sources import schemas
from skytally.sources.buckets import BucketedTable
from skytally.sources.feeds import Dictionaries, Sources
from skytally.sources.files import Location
from skytally.sources.schemas import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    MONEY,
    TEXT,
    schema,
)
from skytally.sources.scratch import scratch_folder
from skytally.sources.tables import Table, TableSpec

MART_KEY_COLUMNS = schema(
    departure_date=DATE,
    departure_airport=TEXT,
    arrival_airport=TEXT,
    aircraft_code=TEXT,
    flight_no=TEXT,
)
MEASURE_COLUMNS = schema(ask=DOUBLE, revenue=MONEY, boarded_count=LONG, rpk=DOUBLE)

_FLIGHT_COLUMNS = schema(
    schemas.SCHEDULE,
    departure_date=DATE,
    distance_km=DOUBLE,
    ask=DOUBLE,
    received_at=TIMESTAMP,
)
_WIDE_ORDER = ("flight_no", "departure_date", "ticket_no")

AIRCRAFTS = TableSpec("aircrafts", schemas.SOURCE_SCHEMAS["aircraft_changes"])
AIRPORTS = TableSpec("airports", schemas.SOURCE_SCHEMAS["airport_changes"])

RAW_FLIGHTS = TableSpec("flights_raw", schemas.FLIGHTS)
RAW_TICKETS = TableSpec("ticket_flights", schemas.TICKETS)
RAW_PASSES = TableSpec("boarding_passes", schemas.PASSES)

# Sorted by flight ID so that selective lookups can skip row groups.
FLIGHTS = TableSpec(
    "flights_enriched", schema(schemas.FLIGHT_IDENTITY, _FLIGHT_COLUMNS), FLIGHT_KEY
)
STATUSES = TableSpec(
    "current_statuses",
    schema(
        schemas.STATUS, departure_date=DATE, updated_at=TIMESTAMP, received_at=TIMESTAMP
    ),
    STATUS_KEY,
    by_month=True,
)
TICKETS_WIDE = TableSpec(
    "tickets_wide", schema(schemas.SALE, _FLIGHT_COLUMNS), _WIDE_ORDER, by_month=True
)
BOARDINGS_WIDE = TableSpec(
    "boardings_wide",
    schema(schema(boarding_no=INT, seat_no=TEXT), schemas.SALE, _FLIGHT_COLUMNS),
    _WIDE_ORDER,
    by_month=True,
)
MART = TableSpec(
    "flight_metrics", schema(MART_KEY_COLUMNS, MEASURE_COLUMNS), MART_KEY, by_month=True
)
ROLLUP = TableSpec(
    "aircraft_daily_rollup",
    schema(schema(departure_date=DATE, aircraft_code=TEXT), MEASURE_COLUMNS),
    ROLLUP_KEY,
)
ROUTE_TOTALS = TableSpec(
    "route_totals",
    schema(
        MEASURE_COLUMNS,
        departure_month=INT,
        departure_airport=TEXT,
        arrival_airport=TEXT,
    ),
)
DASHBOARD = TableSpec(
    "route_dashboard",
    schema(
        departure_month=INT,
        route=TEXT,
        dep_city=TEXT,
        arr_city=TEXT,
        total_ask=DOUBLE,
        total_passengers=LONG,
        total_revenue=MONEY,
        **{"yield": DOUBLE},
        load_factor=DOUBLE,
        rask=DOUBLE,
        performance=TEXT,
    ),
    ("departure_month", "route"),
)


class Warehouse:
    """A directory of tables. Defaults to a temporary directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.location = Location(spark, path) if path else scratch_folder(spark)

        self.aircrafts = self.table(AIRCRAFTS)
        self.airports = self.table(AIRPORTS)
        self.raw_flights = self.table(RAW_FLIGHTS)
        self.raw_tickets = BucketedTable(self.location, RAW_TICKETS, LEG_KEY)
        self.raw_passes = BucketedTable(self.location, RAW_PASSES, LEG_KEY)
        self.flights = self.table(FLIGHTS)
        self.statuses = self.table(STATUSES)
        self.tickets_wide = self.table(TICKETS_WIDE)
        self.boardings_wide = self.table(BOARDINGS_WIDE)
        self.mart = self.table(MART)
        self.rollup = self.table(ROLLUP)
        self.route_totals = self.table(ROUTE_TOTALS)
        self.dashboard = self.table(DASHBOARD)

        # Raw tables and their derived layers, keyed by feed name.
        self.raw = {
            t.spec.name: t
            for t in (self.raw_flights, self.raw_tickets, self.raw_passes)
        }
        self.layers = {
            "flights_raw": self.flights,
            "flight_statuses": self.statuses,
            "ticket_flights": self.tickets_wide,
            "boarding_passes": self.boardings_wide,
        }

    def table(self, spec: TableSpec) -> Table:
        """Return this warehouse's table for `spec`, which may be a job-specific table."""
        return Table(self.location, spec)

    def tables(self) -> list[Table]:
        """Return the standard tables that have been loaded."""
        return [
            attr
            for attr in vars(self).values()
            if isinstance(attr, Table) and attr.exists()
        ]

    def size_buckets_for(self, sources: Sources) -> None:
        """Size a new warehouse's buckets for all source tickets, even if loaded incrementally."""
        if not self.raw_tickets.exists():
            self.raw_tickets.size_for(sources.tickets.count(), like=sources.tickets)

    def metrics(self, window: DateWindow | None = None) -> DataFrame:
        """Read the mart with its partial rows aggregated to one row per key."""
        return fold(read_window(self.mart, window) if window else self.mart.read())

    def current_statuses(self) -> DataFrame:
        """Return the latest status per flight number and day, shuffling only multi-load months."""
        updated_months = self.statuses.months_with_more_loads_than(1)
        if not updated_months:
            return self.statuses.read()
        single_load_months = set(self.statuses.months_with_more_loads_than(0)) - set(
            updated_months
        )
        latest = newest_per_service(self.statuses.read(updated_months))
        return self.statuses.read(single_load_months).unionByName(latest)

    def dictionaries(self, sources: Sources) -> Dictionaries:
        """Read the stored dictionaries, falling back to the sources for any that are missing."""
        tables = (self.airports, self.aircrafts)
        return Dictionaries(
            *(read_dictionary_or_source(table, sources) for table in tables)
        )


def read_dictionary_or_source(dictionary: Table, sources: Sources) -> DataFrame:
    """Read a stored dictionary, falling back to the sources if it does not exist."""
    return (
        dictionary.read() if dictionary.exists() else sources.read(dictionary.spec.name)
    )


def read_window(table: Table, window: DateWindow) -> DataFrame:
    """Read the rows with a departure date in `window`, pruning all other month partitions."""
    return table.read(window.months).where(window.holds_day("departure_date"))
