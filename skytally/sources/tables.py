"""Parquet tables that follow the write-audit-publish pattern.

Each load is written to a new folder, audited, and then committed through a small manifest file.
Readers therefore never see a partial load, an interrupted job leaves the table unchanged, and
replayed loads are detected. Files are never overwritten or deleted. Each table supports only one
writer at a time.

    tickets_wide/load-<id>/departure_month=201609/part-*.parquet
    tickets_wide/manifest-0000000001.json
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytally.errors import ConcurrentWriteError, RowCountError
from skytally.functions.dates import month_key
from skytally.operators.ranges import AS_STORED_COLUMN, RANGE_COLUMN
from skytally.session import TABLE_SETTINGS, default_settings
from skytally.sources.files import Location
from skytally.sources.schemas import TIMESTAMP, require_schema, schema

log = logging.getLogger(__name__)

LOAD_TIME = "inserted_at"
_DAY = "departure_date"
_MONTH = "departure_month"
_PREPARTITIONED_MODES = (RANGE_COLUMN, AS_STORED_COLUMN)
# Allow rows bucketed only by `RANGE_COLUMN` to be joined without a shuffle.
_COLOCATED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Maps each load folder name to a subset of its month partitions.
_MonthsByFolder = dict[str, list[int]]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, per-file sort order and whether it is partitioned by month."""

    name: str
    schema: StructType
    sort_by: tuple[str, ...] = ()
    by_month: bool = False


@dataclass(frozen=True)
class Load:
    """Idempotency key for one write: a delivery, or a micro-batch with an increasing batch ID."""

    writer: str
    batch: int = 0


class StagedReload(NamedTuple):
    """Staged rows that can be audited but are not visible to readers until `publish()`."""

    rows: DataFrame
    publish: Callable[[], DataFrame]


@dataclass
class _Manifest:
    version: int = 0
    visible: _MonthsByFolder = field(default_factory=dict)
    # Per writer: the last committed batch ID and the folders that batch appended.
    last_batch: dict[str, int] = field(default_factory=dict)
    last_written: dict[str, _MonthsByFolder] = field(default_factory=dict)

    def has(self, load: Load) -> bool:
        return load.batch <= self.last_batch.get(load.writer, -1)

    def record(self, load: Load, written: _MonthsByFolder) -> None:
        if not self.has(load):
            self.last_batch[load.writer] = load.batch
            self.last_written[load.writer] = written

    def written_by(self, load: Load) -> _MonthsByFolder:
        return (
            self.last_written[load.writer]
            if load.batch == self.last_batch[load.writer]
            else {}
        )


class Table:
    """A versioned Parquet table. Reads return snapshots that later writes do not affect."""

    def __init__(self, parent: Location, spec: TableSpec) -> None:
        self.spark = parent.spark
        self.location = parent / spec.name
        self.spec = spec
        self._known_version = 0

    def exists(self) -> bool:
        """Return whether any load has been published, even an empty one."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits so far.

        Uses exponential search from the last known version instead of listing the folder.
        """
        version = self._known_version
        step = 1
        doubling = True
        while step:
            found = self._manifest_file(version + step).exists()
            version = version + step * found
            doubling = doubling and found
            step = step * 2 if doubling else step // 2
        self._known_version = version
        return version

    def loads(self) -> list[Load]:
        """Return each writer's last published load."""
        return [Load(*entry) for entry in self._manifest().last_batch.items()]

    def last_load(self, writer: str) -> Load | None:
        """Return the last load published by `writer`, or None."""
        return next((load for load in self.loads() if load.writer == writer), None)

    def has(self, load: Load) -> bool:
        """Return whether `load` has already been published."""
        return self._manifest().has(load)

    def read(
        self, months: Collection[int] | None = None, load_time: bool = False
    ) -> DataFrame:
        """Read the published rows. With `months`, other partitions are pruned before listing."""
        return self._scan(self._manifest().visible, months, load_time)

    def split_at(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows at `version` and those appended since, or None if any were rewritten."""
        base = self._manifest(version).visible
        current = self._manifest().visible
        if any(current.get(folder) != months for folder, months in base.items()):
            return None
        return self._scan(base), self._scan(
            {f: current[f] for f in current.keys() - base.keys()}
        )

    def append(
        self, df: DataFrame, load: Load, expect_rows: int | None = None
    ) -> DataFrame:
        """Append `df` idempotently, skipping the write if `load` is already published.

        In both cases, return the rows the load appended, so a job interrupted after this step can
        resume with them. The result is empty if the writer has since published a later batch.
        """
        manifest = self._manifest()
        if manifest.has(load):
            log.info("%s already has %s", self.spec.name, load)
            return self._scan(manifest.written_by(load))
        written = self._write_and_audit(df, expect_rows)
        manifest.record(load, written)
        return self._publish(written, manifest)

    def reload(
        self, df: DataFrame, loads: Iterable[Load] = (), expect_rows: int | None = None
    ) -> DataFrame:
        """Run a full refresh: replace all rows with `df` and reset the load history to `loads`."""
        return self.stage_reload(df, loads, expect_rows).publish()

    def stage_reload(
        self, df: DataFrame, loads: Iterable[Load] = (), expect_rows: int | None = None
    ) -> StagedReload:
        """Write a `reload` without publishing it."""
        manifest = _Manifest(self.version())
        for load in loads:
            manifest.record(load, {})
        written = self._write_and_audit(df, expect_rows)
        return StagedReload(
            self._scan(written), lambda: self._publish(written, manifest)
        )

    def replace(
        self,
        df: DataFrame,
        months: Collection[int] | None = None,
        loads: Iterable[Load] = (),
        expect_rows: int | None = None,
        if_version: int | None = None,
    ) -> DataFrame:
        """Atomically replace `months` (or the whole table) with `df` and return the written rows.

        `loads` are recorded as published. If `df` derives from this table, pass the version that
        was read as `if_version`, so a concurrent commit raises an error instead of being lost.
        """
        manifest = self._manifest()
        manifest.visible = _exclude_months(manifest.visible, months)
        if if_version not in (None, manifest.version):
            raise ConcurrentWriteError(
                f"{self.spec.name} changed after it was read; run it again"
            )
        for load in loads:
            manifest.record(load, {})
        return self._publish(self._write_and_audit(df, expect_rows), manifest)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        months: Collection[int] | None = None,
        load: Load | None = None,
    ) -> None:
        """Replace `months` (or the whole table) with `transform(existing rows)`."""
        version = self.version()
        self.replace(
            transform(self.read(months)),
            months,
            [load] if load else [],
            if_version=version,
        )

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert by rewriting only the affected partitions as `combine(existing + changes)`."""
        self.rewrite(
            lambda df: combine(df.unionByName(changes)), get_partition_months(changes)
        )

    def load_count(self) -> int:
        """Return the number of load folders in the current version."""
        return len(self._manifest().visible)

    def months_with_more_loads_than(self, limit: int) -> list[int]:
        """Return the months whose rows span more than `limit` load folders."""
        counts = Counter(
            month for months in self._manifest().visible.values() for month in months
        )
        return [month for month, count in counts.items() if count > limit]

    def compact(
        self, max_loads: int, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each month (or unpartitioned table) exceeding `max_loads`, keeping load times.

        `combine` may merge rows. Unpartitioned tables get one sort key range per output file.
        """
        manifest, spec = self._manifest(), self.spec
        months = self.months_with_more_loads_than(max_loads) if spec.by_month else None
        if len(manifest.visible) > max_loads and months != []:
            df = combine(self.read(months, load_time=True))
            if spec.sort_by and not spec.by_month:
                df = df.repartitionByRange(*spec.sort_by)
            self.replace(df, months, if_version=manifest.version)

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned load folders, safe to delete once all jobs finish."""
        visible = self._manifest().visible
        unused = [name for name in self.location.names("load-*") if name not in visible]
        return [(self.location / name).path for name in unused]

    def _scan(
        self,
        folders: _MonthsByFolder,
        months: Collection[int] | None = None,
        load_time: bool = False,
    ) -> DataFrame:
        subpaths = list(folders)
        if self.spec.by_month:
            subpaths = [
                f"{folder}/{_MONTH}={month}"
                for folder, stored_months in folders.items()
                for month in stored_months
                if months is None or month in months
            ]
        read_schema = schema(
            self.spec.schema, **({LOAD_TIME: TIMESTAMP} if load_time else {})
        )
        if not subpaths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        paths = ((self.location / subpath).path for subpath in subpaths)
        return self.spark.read.schema(read_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write_and_audit(
        self, df: DataFrame, expect_rows: int | None
    ) -> _MonthsByFolder:
        load_time = (
            LOAD_TIME
            if LOAD_TIME in df.columns
            else f"current_timestamp() AS {LOAD_TIME}"
        )
        marker_cols = [col for col in _PREPARTITIONED_MODES if col in df.columns]
        df = df.selectExpr(*self.spec.schema.names, load_time, *marker_cols)
        require_schema(
            self.spec.name, df.schema[: len(self.spec.schema)], self.spec.schema
        )
        folder = f"load-{uuid.uuid4().hex}"
        settings = TABLE_SETTINGS | (
            _COLOCATED_JOIN_SETTINGS if RANGE_COLUMN in marker_cols else {}
        )
        with default_settings(df.sparkSession, settings):
            written = {folder: self._write(df, self.location / folder)}
        if (
            expect_rows is not None
            and (count := self._scan(written).count()) != expect_rows
        ):
            raise RowCountError(
                f"{self.spec.name}: stored {count} rows, expected {expect_rows}"
            )
        return written

    def _publish(self, written: _MonthsByFolder, manifest: _Manifest) -> DataFrame:
        manifest.version += 1
        manifest.visible |= written
        temp_file = self.location / f"_draft-{uuid.uuid4().hex}.json"
        temp_file.write_text(json.dumps(asdict(manifest)))
        if not temp_file.rename_if_free(self._manifest_file(manifest.version)):
            raise ConcurrentWriteError(
                f"{self.spec.name} changed during the write; run it again"
            )
        log.info("published version %d of %s", manifest.version, self.spec.name)
        return self._scan(written)

    def _write(self, df: DataFrame, target: Location) -> list[int]:
        """Write sorted files and return their months. Pre-partitioned input is not shuffled."""
        spec = self.spec
        is_prepartitioned = any(col in df.columns for col in _PREPARTITIONED_MODES)
        df = df.drop(*_PREPARTITIONED_MODES)
        if not spec.by_month:
            sorted_df = df.sortWithinPartitions(*spec.sort_by) if spec.sort_by else df
            sorted_df.write.parquet(target.path)
            return []

        # Rebalancing coalesces small days and splits large ones into even files of few days each,
        # so date filters can skip files. Unlike range partitioning, it needs no sampling pass.
        balanced_df = df if is_prepartitioned else df.hint("rebalance", _DAY)
        with_month_df = balanced_df.withColumn(_MONTH, month_key(_DAY))
        sorted_df = with_month_df.sortWithinPartitions(_MONTH, *spec.sort_by)
        sorted_df.write.partitionBy(_MONTH).parquet(target.path)
        return [int(name.split("=")[1]) for name in target.names(f"{_MONTH}=*")]

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        return _Manifest(
            **json.loads(self._manifest_file(version).read_text()) if version else {}
        )

    def _manifest_file(self, version: int) -> Location:
        return self.location / f"manifest-{version:010d}.json"


def get_partition_months(df: DataFrame) -> list[int]:
    """Return the distinct month partition values for the rows in `df`."""
    return [month for (month,) in df.select(month_key(_DAY)).distinct().collect()]


def _exclude_months(
    folders: _MonthsByFolder, months: Collection[int] | None
) -> _MonthsByFolder:
    if months is None:
        return {}
    remaining = {
        folder: sorted(set(stored) - set(months)) for folder, stored in folders.items()
    }
    return {
        folder: partitions for folder, partitions in remaining.items() if partitions
    }
