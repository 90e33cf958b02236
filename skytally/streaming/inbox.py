"""Read source feeds as file streams."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.concurrency import run_concurrently
from skytally.errors import InvalidArgumentError
from skytally.session import TABLE_SETTINGS, default_settings
from skytally.sources.feeds import Sources
from skytally.sources.files import Location
from skytally.sources.schemas import SOURCE_SCHEMAS
from skytally.sources.tables import Load
from skytally.warehouse.bulk import FILE_IDENTITY, not_in_bulk_load
from skytally.warehouse.layout import Warehouse

DEFAULT_BATCHES = 3

# Cap the batch size regardless of the backlog to limit reprocessing after a failure.
MAX_FILES_PER_BATCH = 4_000

# Extracts are split into one file per core per batch, unless files would fall below this size.
MIN_ROWS_PER_FILE = 30_000

# An extract's split files are stored in a directory named after its content fingerprint.
_EXTRACT_IDENTITY = "split_part(_metadata.file_path, '/', -2)"


@dataclass(frozen=True)
class Inbox:
    """Streams each feed in a source directory in approximately `batches` micro-batches.

    A directory feed is streamed in place, and new files are picked up by the next run. A
    single-file feed is treated as a complete extract. It is split once into several files in the
    warehouse, because a stream cannot read less than one file per batch. An extract whose content
    has changed is treated as an additional delivery.
    """

    sources: Sources
    warehouse: Warehouse
    batches: int = DEFAULT_BATCHES

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise InvalidArgumentError(
                f"a stream needs at least one batch, not {self.batches}"
            )

    def prepare(self, *feeds: str) -> None:
        """Validate and split feeds concurrently, so that a job fails fast on an invalid feed."""
        run_concurrently(
            self.sources.spark, *(partial(self._folder, feed) for feed in feeds)
        )

    def stream(self, feed: str, bulk_load: Load | None = None) -> DataFrame:
        """Stream a feed with its declared schema, excluding any rows ingested by `bulk_load`."""
        feed_dir = self._folder(feed)
        max_files = min(
            max(round(feed_dir.count("[^_.]*") / self.batches), 1), MAX_FILES_PER_BATCH
        )
        in_place = feed_dir.path == self.sources.path(feed)
        df = (
            self.sources.spark.readStream.schema(SOURCE_SCHEMAS[feed])
            .option("maxFilesPerTrigger", max_files)
            # By default, Spark would ignore a new file whose timestamp is over a week old.
            .option("maxFileAge", "36500d")
            .parquet((feed_dir if in_place else self._extracts(feed) / "*").path)
        )
        file_id_sql = FILE_IDENTITY if in_place else _EXTRACT_IDENTITY
        return (
            df.where(not_in_bulk_load(self.warehouse, bulk_load, file_id_sql))
            if bulk_load
            else df
        )

    def in_bulk(self) -> Inbox:
        """Return a copy that uses the fewest batches, for feeds that a job only needs to store."""
        return replace(self, batches=1)

    def _folder(self, feed: str) -> Location:
        spark = self.sources.spark
        df = self.sources.read(feed)
        source = Location(spark, self.sources.path(feed))
        if not source.is_file():
            return source
        split_dir = self._extracts(feed) / self.sources.fingerprint(feed)
        if not split_dir.exists():
            staging_dir = (
                self.warehouse.location / "inbox" / f"_draft-{uuid.uuid4().hex}"
            )
            self._cut(df, staging_dir)
            staging_dir.rename_if_free(split_dir)
        return split_dir

    def _extracts(self, feed: str) -> Location:
        return self.warehouse.location / "inbox" / feed

    def _cut(self, df: DataFrame, target: Location) -> None:
        rows_per_batch = math.ceil(df.count() / self.batches)
        cores = target.spark.sparkContext.defaultParallelism
        files_per_batch = min(max(rows_per_batch // MIN_ROWS_PER_FILE, 1), cores)
        rows_per_file = math.ceil(rows_per_batch / files_per_batch)
        with default_settings(df.sparkSession, TABLE_SETTINGS):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(target.path)


def open_inbox(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, batches: int
) -> tuple[Inbox, Warehouse]:
    """Return the source inbox and target warehouse for a streaming job."""
    warehouse = Warehouse(spark, warehouse_dir)
    return Inbox(Sources(spark, source_dir), warehouse, batches), warehouse
