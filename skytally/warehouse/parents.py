"""Look up a batch's parent flights and their related rows without full table scans."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.dates import EPOCH_DAY
from skytally.operators.joins import KeyFilter
from skytally.operators.ranges import KeyRanges
from skytally.operators.skew import max_group_rows, task_count
from skytally.plans.wide import compute_flight_ranges
from skytally.sources import schemas
from skytally.sources.tables import Table
from skytally.warehouse.layout import Warehouse


class StoredParents:
    """Stored rows for the flights that a batch references. Results may include other flights."""

    def __init__(self, warehouse: Warehouse, children: DataFrame) -> None:
        self._warehouse = warehouse
        self.of_these_flights = KeyFilter(children, "flight_id")
        self._flights = self.of_these_flights(warehouse.flights.read())
        self.child_rows = self.of_these_flights.wanted_rows
        self.is_large_load = task_count(warehouse.spark, self.child_rows) > 1
        is_skewed = self.of_these_flights.largest_group > max_group_rows(
            warehouse.spark
        )
        self._sampled = (
            children if is_skewed or self.is_large_load else children.limit(0)
        )

    def ranges(self, *parents: DataFrame) -> KeyRanges:
        """Compute key ranges for the join to `parents`. Small, unskewed batches are not reread."""
        return compute_flight_ranges(self._sampled, *parents)

    def flights(self) -> DataFrame:
        """Return the enriched rows for the referenced flights."""
        return self._flights

    def tickets(self) -> DataFrame:
        """Return the ticket rows for the referenced flights."""
        wide = self.on_their_days(self._warehouse.tickets_wide)
        return self.of_these_flights(wide.select(*schemas.TICKETS.names))

    def on_their_days(self, wide_table: Table) -> DataFrame:
        """Read rows for the flights' departure dates and the sentinel date for unknown flights."""
        stored = wide_table.read(
            {day.year * 100 + day.month for day in self._days}, load_time=True
        )
        date_literals = ", ".join(f"DATE '{day}'" for day in self._days)
        return stored.where(F.expr(f"departure_date IN ({date_literals})"))

    @cached_property
    def _days(self) -> list[date]:
        flights = self.of_these_flights.closely(self._warehouse.flights.read())
        departure_dates = flights.select("departure_date").distinct()
        return [EPOCH_DAY, *(day for (day,) in departure_dates.collect())]
