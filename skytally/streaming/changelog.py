"""Merge-on-read upserts for tables that are too large to rewrite on every batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.schemas import LONG, schema
from skytally.sources.tables import Load, Table, TableSpec
from skytally.streaming.runner import BATCH
from skytally.warehouse.layout import Warehouse

# Once a job has caught up, it compacts its changelog if the load count exceeds this threshold.
MAX_LOADS = 64


@dataclass(frozen=True)
class Changelog:
    """A merge-on-read table.

    Each batch appends all rows for the keys it changed. Readers keep the latest batch per key.
    """

    name: str
    keys: tuple[str, ...]
    columns: StructType

    def table(self, warehouse: Warehouse) -> Table:
        """Return the underlying changelog table, including superseded rows."""
        versioned_schema = schema(self.columns, **{BATCH: LONG})
        return warehouse.table(TableSpec(self.name, versioned_schema, self.keys))

    def upsert(self, warehouse: Warehouse, df: DataFrame, load: Load) -> DataFrame:
        """Append rows that supersede earlier rows with the same keys, and return them as stored."""
        table = self.table(warehouse)
        versioned_df = df.withColumn(BATCH, F.lit(table.version()).cast(LONG))
        return table.append(versioned_df, load).drop(BATCH)

    def current(
        self,
        warehouse: Warehouse,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the rows from the latest batch for each key.

        `key_filter` is applied first and must keep or drop all rows of a key. Ranking is skipped
        when the table has only one load.
        """
        table = self.table(warehouse)
        log_df = key_filter(table.read())
        return (self._in_force(log_df) if table.load_count() > 1 else log_df).drop(
            BATCH
        )

    def compact(self, warehouse: Warehouse, max_loads: int = MAX_LOADS) -> None:
        """Rewrite the changelog without superseded rows if it has more than `max_loads` loads."""
        self.table(warehouse).compact(max_loads, self._in_force)

    def _in_force(self, log_df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        )
        return (
            log_df.withColumn("_age", batch_rank).where(F.col("_age") == 1).drop("_age")
        )
