"""Tables whose loads share one bucket layout, so they can be joined without a shuffle.

    ticket_flights/load-<id>/buckets/part-*_<bucket>.c000.parquet
    ticket_flights/load-<id>/hot/part-*.parquet

A hot key (too many rows for one task) would skew its bucket, so its rows are stored in `hot`.
Spark reads bucket metadata only from its catalog, so the files are registered as external tables.

When it gives evenly sized buckets, rows are bucketed by run (a contiguous range of the last key),
and each run is treated as one key. This also allows co-located joins on the last key alone.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_few, union_all
from skytally.operators.ranges import (
    AS_STORED_COLUMN,
    RANGE_COLUMN,
    KeyRuns,
    as_stored,
    choose_run_bits,
)
from skytally.operators.skew import find_keys_to_salt, estimate_key_stats, task_count
from skytally.sources.files import Location
from skytally.sources.schemas import LONG, schema
from skytally.sources.tables import Table, TableSpec

BUCKETS_SETTING = "spark.skytally.buckets"

# Metadata file with the bucket count and, when bucketing by run, the runs' `bits`.
_BUCKET_COUNT = "bucket-count"
_RUN = "_run"
_LOAD_FOLDER = r"/(load-[0-9a-f]+)/(buckets|hot)/[^/]+$"

# Bounds on a load's tasks per bucket for writing other tables directly from its buckets.
# Below the minimum the output files are tiny; above the maximum a bucket is too large to sort.
_MIN_FILL, _MAX_FILL = 1 / 16, 2


class BucketedTable(Table):
    """A table bucketed by `keys`, with the same layout as the other tables in its parent folder."""

    def __init__(self, parent: Location, spec: TableSpec, keys: Sequence[str]) -> None:
        super().__init__(parent, spec)
        self.keys = list(keys)
        self._parent = parent

    def size_for(self, row_count: int, like: DataFrame | None = None) -> None:
        """Persist the parent folder's bucket count, unless an earlier call or write already did.

        Use the configured count, or else enough for `row_count` rows per table and at least one
        per core. If the rows need multiple tasks, derive the key runs from the `like` DataFrame.
        """
        if not (layout_file := self._parent / _BUCKET_COUNT).exists():
            default = max(
                task_count(self.spark, row_count),
                self.spark.sparkContext.defaultParallelism,
            )
            num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
            is_large = like is not None and task_count(self.spark, row_count) > 1
            bits = (
                choose_run_bits(like, self.keys[-1], num_buckets) if is_large else None
            )
            temp_file = self._parent / f"_draft-{uuid.uuid4().hex}"
            temp_file.write_text(
                str(num_buckets) if bits is None else f"{num_buckets} {bits}"
            )
            temp_file.rename_if_free(layout_file)

    def runs(self) -> KeyRuns | None:
        """Return the last key's run layout, or None if the table is not bucketed by run."""
        layout_file = self._parent / _BUCKET_COUNT
        layout = layout_file.read_text().split() if layout_file.exists() else []
        return KeyRuns(self.keys[-1], *map(int, layout)) if len(layout) == 2 else None

    def runs_filled_by(self, row_count: int) -> KeyRuns | None:
        """Return the run layout for a multi-task load whose tasks per bucket are within bounds."""
        num_tasks = task_count(self.spark, row_count)
        runs = self.runs() if num_tasks > 1 else None
        return (
            runs
            if runs and _MIN_FILL <= num_tasks / runs.buckets <= _MAX_FILL
            else None
        )

    def withdraw(self, condition: Column) -> None:
        """Delete rows matching `condition`, rewriting only the affected loads."""
        manifest = self._manifest()
        folder = F.regexp_extract(F.input_file_name(), _LOAD_FOLDER, 1)
        affected = (
            self._scan(manifest.visible)
            .where(condition)
            .select(folder)
            .distinct()
            .collect()
        )
        if affected:
            df = self._scan(
                {name: manifest.visible.pop(name) for (name,) in affected}, None, True
            )
            with as_stored(df.where(~condition), df.count()) as remaining_df:
                self._publish(self._write_and_audit(remaining_df, None), manifest)

    def in_buckets(self, stored_df: DataFrame) -> DataFrame:
        """Given whole loads read from this table, return a bucketed scan of their non-hot rows."""
        folders = self._folders(stored_df, "buckets")
        keys = self._bucket_keys()
        if not folders:
            return self.with_run(stored_df).limit(0)
        table_schema = schema(
            self.spec.schema, **({_RUN: LONG} if _RUN in keys else {})
        )
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(keys)}) INTO {self._bucket_count()} BUCKETS"
        )
        ddl = (
            f"({table_schema.toDDL()}, folder STRING) USING parquet PARTITIONED BY (folder) "
            f"{bucket_clause} LOCATION {_quote_uri(self.location)}"
        )
        name = f"{self.spec.name}_{hashlib.sha256(ddl.encode()).hexdigest()[:16]}"
        partitions = (
            f"PARTITION (folder='{folder}') LOCATION {_quote_uri(self.location / folder / 'buckets')}"
            for folder in folders
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {ddl}")
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        return (
            self.spark.table(name).where(F.col("folder").isin(folders)).drop("folder")
        )

    def outside_buckets(self, stored_df: DataFrame) -> list[DataFrame]:
        """Given whole loads read from this table, return the keys of each load's hot rows."""
        paths = (
            (self.location / name / "hot").path
            for name in self._folders(stored_df, "hot")
        )
        return [
            self.spark.read.parquet(path).select(*self._bucket_keys()) for path in paths
        ]

    def with_run(self, df: DataFrame) -> DataFrame:
        """Add the run number column if the table is bucketed by run."""
        return df.withColumn(_RUN, runs.number()) if (runs := self.runs()) else df

    def _folders(self, stored_df: DataFrame, subfolder: str) -> list[str]:
        path_parts = {
            re.search(_LOAD_FOLDER, file).groups() for file in stored_df.inputFiles()
        }
        return sorted(folder for folder, kind in path_parts if kind == subfolder)

    def _write(self, df: DataFrame, target: Location) -> list[int]:
        is_bucketed = AS_STORED_COLUMN in df.columns
        df = df.drop(AS_STORED_COLUMN, RANGE_COLUMN)
        df, keys = self.with_run(df), self._bucket_keys()
        stats = estimate_key_stats(df, keys)
        self.size_for(stats.rows)
        if stats.has_hot_key and (hot_keys := find_keys_to_salt(df, keys)) is not None:
            df.join(F.broadcast(hot_keys), keys, "semi").write.parquet(
                (target / "hot").path
            )
            df = df.join(F.broadcast(hot_keys), keys, "anti")
        num_buckets = self._bucket_count()
        temp_table = f"{self.spec.name}_{uuid.uuid4().hex}"
        if not is_bucketed:
            # Repartition to a multiple of the bucket count so each task writes only one bucket.
            files_per_bucket = max(
                round(task_count(self.spark, stats.rows) / num_buckets), 1
            )
            # The run number is derived from the key, so recompute it instead of shuffling it.
            exprs = [runs.number()] if (runs := self.runs()) else keys
            df = self.with_run(
                df.drop(_RUN).repartition(num_buckets * files_per_bucket, *exprs)
            )
        # Sort by the last key first so filters on it can skip most row groups.
        writer = df.write.bucketBy(num_buckets, *self._bucket_keys()).sortBy(
            *reversed(self.keys)
        )
        writer.saveAsTable(temp_table, "parquet", path=(target / "buckets").uri())
        self.spark.sql(f"DROP TABLE {temp_table}")
        return []

    def _bucket_count(self) -> int:
        return int((self._parent / _BUCKET_COUNT).read_text().split()[0])

    def _bucket_keys(self) -> list[str]:
        return [_RUN] if self.runs() else self.keys


def split_colocated(scans: dict[BucketedTable, DataFrame]) -> list[list[DataFrame]]:
    """Split table scans into groups with disjoint keys, each with one DataFrame per table.

    The first group uses bucketed scans. If there are hot keys, a second holds all their rows.
    When bucketing by run, the first group exposes the run number as `RANGE_COLUMN`.
    """
    bucketed_dfs = [table.in_buckets(df) for table, df in scans.items()]
    hot_key_dfs = [
        keys for table, df in scans.items() for keys in table.outside_buckets(df)
    ]
    if not hot_key_dfs:
        return [[_preserve_bucketing(df) for df in bucketed_dfs]]
    hot_keys = broadcast_if_few(union_all(hot_key_dfs).distinct())
    keyed_dfs = [table.with_run(df) for table, df in scans.items()]
    return [
        [
            _preserve_bucketing(df.join(hot_keys, hot_keys.columns, "anti"))
            for df in bucketed_dfs
        ],
        [df.join(hot_keys, hot_keys.columns, "semi").drop(_RUN) for df in keyed_dfs],
    ]


def _preserve_bucketing(bucketed_df: DataFrame) -> DataFrame:
    """Rename the bucket column; otherwise Spark loses bucketing across a union of two tables."""
    return bucketed_df.withColumnRenamed(_RUN, RANGE_COLUMN)


def _quote_uri(location: Location) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", location.uri()) + "'"
