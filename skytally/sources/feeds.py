"""The airline's source tables: four append-only feeds and two small dimension tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.errors import MissingTableError
from skytally.functions.dates import utc_midnight
from skytally.sources.files import Location
from skytally.sources.schemas import SOURCE_SCHEMAS, require_schema

FEEDS = ("flights_raw", "flight_statuses", "ticket_flights", "boarding_passes")


@dataclass(frozen=True)
class Dictionaries:
    """The airport and aircraft model dimension tables."""

    airports: DataFrame
    aircrafts: DataFrame


@dataclass(frozen=True)
class Delivery:
    """A batch of rows from the three feeds used to build the mart."""

    flights: DataFrame
    tickets: DataFrame
    passes: DataFrame

    def where(self, condition: Column) -> Delivery:
        """Filter every feed by `condition`."""
        feeds = (self.flights, self.tickets, self.passes)
        return Delivery(*(feed.where(condition) for feed in feeds))


def received_before(cutoff_date: date) -> Column:
    """Return a predicate for feed rows received before 00:00 UTC on `cutoff_date`."""
    return F.col("received_at") < utc_midnight(cutoff_date)


class Sources:
    """Reader for a folder of source tables, each a file or folder named `<name>.parquet`.

    Each table's files are listed once, so all steps of a job see the same snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name not in self._opened:
            self._check_schema(name)
            reader = self.spark.read.schema(SOURCE_SCHEMAS[name])
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if Location(self.spark, self.path(name)).exists():
            return self.read(name)
        return self.spark.createDataFrame([], SOURCE_SCHEMAS[name]).limit(0)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables, listing files and validating schemas concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, name) for name in names)
        )

    def fingerprint(self, name: str) -> str:
        """Return a content fingerprint built from the row count and the sum of row hashes."""
        if name not in self._fingerprints:
            df = self.read(name)
            # Spark's hash skips nulls, so also hash a null indicator for each column.
            row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
            count, hash_sum = df.agg(
                F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
            ).first()
            self._fingerprints[name] = f"{count}-{int(hash_sum or 0) % 2**64:016x}"
        return self._fingerprints[name]

    @property
    def flights(self) -> DataFrame:
        return self.read("flights_raw")

    @property
    def statuses(self) -> DataFrame:
        return self.read("flight_statuses")

    @property
    def tickets(self) -> DataFrame:
        return self.read("ticket_flights")

    @property
    def passes(self) -> DataFrame:
        return self.read("boarding_passes")

    @property
    def airports(self) -> DataFrame:
        return self.read("airports")

    @property
    def aircrafts(self) -> DataFrame:
        return self.read("aircrafts")

    @property
    def dictionaries(self) -> Dictionaries:
        """The initial version of each airport and aircraft."""
        return Dictionaries(*self.read_all("airports", "aircrafts"))

    @property
    def dictionary_changes(self) -> Dictionaries:
        """Later versions of the dimension rows, each effective from its `changed_at`."""
        return Dictionaries(*self.read_all("airport_changes", "aircraft_changes"))

    @property
    def delivery(self) -> Delivery:
        """All flights, tickets and boarding passes."""
        return Delivery(
            *self.read_all("flights_raw", "ticket_flights", "boarding_passes")
        )

    def _check_schema(self, name: str) -> None:
        """Validate the stored schema, if any, since Spark would fill missing columns with nulls."""
        try:
            stored_schema = self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(f"{self.path(name)} does not exist") from error
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            require_schema(name, stored_schema, SOURCE_SCHEMAS[name])
