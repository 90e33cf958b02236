"""Partition sizing by row count, and detection and mitigation of key skew."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.skytally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.skytally.taskRows"
# Sorting or grouping this many wide rows takes 100 to 200 MB.
DEFAULT_TASK_ROWS = 500_000

# Expected number of sampled rows for a group at the hot key threshold. A group of twice that size
# is then missed with a probability below one in ten million.
_SAMPLE_ROWS_AT_THRESHOLD = 50

SALT_COUNT_COLUMN = "_salts"
MAX_SALTED_KEYS = 10_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed: one if the rows fit, otherwise at least one per core."""
    min_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


class KeyStats(NamedTuple):
    """A table's estimated row count, and whether it has a hot key."""

    rows: int
    has_hot_key: bool


def estimate_key_stats(df: DataFrame, keys: Sequence[str]) -> KeyStats:
    """Estimate the row count and key skew from the same sample that `find_hot_keys` uses."""
    spark = df.sparkSession
    groups = sample_keys(df, keys).groupBy(*keys)
    counts = groups.agg(F.count("*").alias("_rows"))
    total, largest = counts.agg(
        F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.max("_rows"))
    ).first()
    fraction = sampled_fraction(spark)
    return KeyStats(round(total / fraction), largest > max_group_rows(spark) * fraction)


def sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the key columns at a rate high enough to detect every hot key."""
    return df.select(*keys).sample(fraction=sampled_fraction(df.sparkSession), seed=0)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about `row_count` rows by key into bounded partitions, unless they fit in one.

    Spark's own partition count comes from a setting or from compressed bytes, not rows per task.
    """
    num_tasks = task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks > 1 else df


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a nearly unique key, so scan tasks do not buffer whole splits to aggregate.

    This is skipped if a key is hot, so that partial aggregation reduces it before the shuffle.
    """
    stats = estimate_key_stats(df, keys)
    return (
        df
        if stats.has_hot_key
        else repartition_by_row_count(df.repartition(*keys), keys, stats.rows)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than `spark.skytally.maxGroupRows`, estimated from a sample.

    Callers use the estimate to choose a plan, never to compute a result.
    """
    return _find_oversized_keys(df, keys).select(*keys)


def find_keys_to_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the largest hot keys and the number of salts each needs, or None if no key is hot.

    At most `MAX_SALTED_KEYS` are returned, so they can be broadcast. Any other key accounts for
    less than `1 / MAX_SALTED_KEYS` of the rows.
    """
    hot_keys = _find_oversized_keys(df, keys)
    if hot_keys.isEmpty():
        return None
    return materialize(
        hot_keys.orderBy(F.desc(SALT_COUNT_COLUMN)).limit(MAX_SALTED_KEYS)
    )


def collapse_duplicates_if_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `copies`, the number of identical rows each row represents, before a join on `keys`.

    Duplicates are collapsed only if a key is hot. For nearly unique keys that would cost a full
    shuffle and remove almost nothing.
    """
    if find_hot_keys(df, keys).isEmpty():
        return df.withColumn("copies", F.lit(1).cast("long"))
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def sampled_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction used by `sample_keys`."""
    return min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / max_group_rows(spark))


def _find_oversized_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    threshold = max_group_rows(df.sparkSession)
    fraction = sampled_fraction(df.sparkSession)
    groups = sample_keys(df, keys).groupBy(*keys)
    salt_counts = groups.agg(
        F.ceil(F.count("*") / (threshold * fraction)).alias(SALT_COUNT_COLUMN)
    )
    return salt_counts.where(F.col(SALT_COUNT_COLUMN) > 1)
