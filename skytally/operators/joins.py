"""Many-to-one joins, key-based pruning of a large table before a join, and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.skew import SALT_COUNT_COLUMN, find_keys_to_salt
from skytally.session import default_settings

# Maximum number of integer keys a filter may broadcast: tens of megabytes as a hash table.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of key ranges a filter may push down to the Parquet scan.
MAX_KEY_RANGES = 32

# By default Spark inlines up to 48 MB of keys in the plan and traverses them on every planning pass.
_LOCAL_RELATION_CONF = {"spark.sql.execution.arrow.localRelationThreshold": "64k"}


def lookup_join(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `parents` (one row per key) in a way that lets Spark split skewed keys.

    There is no broadcast hint: Spark broadcasts `parents` if it is below the size threshold and
    shuffles it otherwise. Adaptive query execution (AQE) then splits a hot key across tasks, unless
    the step before or after the join shares its partitioning, as an aggregation on the same key
    would. The partitioning is therefore hidden from the planner both before and after the join.
    """
    return _hide_partitioning(
        rows.join(_hide_partitioning(parents, keys), list(keys), how), keys
    )


def salted_lookup(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` with hot keys salted, regardless of the AQE settings.

    Hot keys are detected by sampling `rows`, or the cheaper table `sized_by`. Their rows are
    salted with a hash of `spread_by`, and the parent row is replicated for each salt value.
    """
    hot_keys = find_keys_to_salt(rows if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return lookup_join(rows, parents, keys, how)
    salt_count = F.coalesce(SALT_COUNT_COLUMN, F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    rows, parents = (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", salt)
        .drop(SALT_COUNT_COLUMN)
        for df, salt in ((rows, row_salt), (parents, all_salts))
    )
    return lookup_join(rows, parents, [*keys, "_salt"], how).drop("_salt")


def aligned_lookup(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join to a large `parents` table already partitioned by key (aggregated or bucketed).

    `parents` is not reshuffled. Hot keys are detected as in `salted_lookup`; their few parent rows
    are broadcast, so the skewed rows are not shuffled either.
    """
    keys, hot_keys = list(keys), find_keys_to_salt(
        rows if sized_by is None else sized_by, keys
    )
    if hot_keys is None:
        return rows.join(never_broadcast(parents), keys, "left")
    hot_keys = F.broadcast(hot_keys.drop(SALT_COUNT_COLUMN))
    non_skewed = rows.join(hot_keys, keys, "anti").join(
        never_broadcast(parents), keys, "left"
    )
    hot_parents = F.broadcast(parents.join(hot_keys, keys, "semi"))
    return non_skewed.unionByName(
        rows.join(hot_keys, keys, "semi").join(hot_parents, keys, "left")
    )


def colocated_lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    copied_columns: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Left join `copied_columns` from the first parent row per key, ordered by `order_by`.

    Tables bucketed identically on just one of the keys are not shuffled. Spark would shuffle them
    for a join, but not for a window over their union.
    """
    parent_struct = F.struct(*dict.fromkeys([*order_by, *copied_columns])).alias(
        "_parent"
    )
    combined = union_all(
        [rows, parents.dropna(subset=list(keys)).select(*keys, parent_struct)]
    )
    with_parent = combined.withColumn(
        "_first", F.min("_parent").over(Window.partitionBy(*keys))
    )
    child_rows = with_parent.where(F.col("_parent").isNull())
    return child_rows.select(
        *rows.columns, *(f"_first.{name}" for name in copied_columns)
    )


def broadcast_if_few(rows: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def _hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the planner loses track of their partitioning."""
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that is as large as a source feed.

    Spark estimates sizes from compressed bytes and would broadcast millions of rows of a narrow
    table. A sort-merge join is faster in that case and can spill to disk.
    """
    return rows.hint("merge")


class KeyFilter:
    """Shuffle-free pre-filter that keeps at least the rows whose key occurs in `keys_df`.

    The min/max range of the integer keys is pushed down to the Parquet scan to skip row groups. If
    the keys cover less than half of that range and are few enough to broadcast, the scan also skips
    the widest gaps between them, and a broadcast semi join drops all other rows. Rows that share a
    key are either all kept or all dropped.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        self._key = key
        self._counts = keys_df.groupBy(key).count()
        count_aggs = (F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count")))
        stats = self._counts.agg(
            F.min(key), F.max(key), F.count(key), *count_aggs
        ).first()
        (
            self._low,
            self._high,
            self._distinct_keys,
            self.wanted_rows,
            self.largest_group,
        ) = stats

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self._distinct_keys > MAX_BROADCAST_KEYS:
            return self._in_range(rows)
        return self.closely(rows)

    def closely(self, rows: DataFrame) -> DataFrame:
        """Filter to at most twice as many keys as requested, even if that requires a shuffle."""
        is_dense = (
            self._distinct_keys and 2 * self._distinct_keys > self._high - self._low
        )
        return self._in_range(rows) if is_dense else self.exactly(rows)

    def exactly(self, rows: DataFrame) -> DataFrame:
        """Filter to exactly the requested keys, for callers that cannot accept false positives."""
        if not self._distinct_keys:
            return rows.limit(0)
        if self._distinct_keys > MAX_BROADCAST_KEYS:
            keys_df = self._counts.select(self._key).toDF("_wanted")
        else:
            spark = rows.sparkSession
            arrow_keys = self._few_keys
            with default_settings(spark, _LOCAL_RELATION_CONF):
                keys_df = F.broadcast(spark.createDataFrame(arrow_keys).toDF("_wanted"))
            rows = rows.where(self._outside_gaps())
        return self._in_range(rows).join(
            keys_df, F.col(self._key) == F.col("_wanted"), "left_semi"
        )

    def _in_range(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col(self._key).between(self._low, self._high))

    def _outside_gaps(self) -> Column:
        keys = np.sort(self._few_keys[0].to_numpy())
        widest_gap_indices = np.argsort(np.diff(keys.astype(float)))[
            1 - MAX_KEY_RANGES :
        ]
        runs = np.split(keys, np.sort(widest_gap_indices) + 1)
        predicates = (
            f"{self._key} >= {run[0]} AND {self._key} <= {run[-1]}" for run in runs
        )
        return F.expr(" OR ".join(predicates))

    @cached_property
    def _few_keys(self) -> pa.Table:
        return self._counts.select(self._key).dropna().toArrow()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in `union_all`, adding each one's label as the first column."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
