"""Co-partitioning of large tables by key range, so that a chain of steps needs only one shuffle.

Any join, aggregation or window whose keys include that key then runs without another shuffle. The
rows can also be written directly: each file holds one range, so a key filter skips the other files.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import union_all
from skytally.operators.skew import (
    sample_keys,
    estimate_key_stats,
    max_group_rows,
    sampled_fraction,
    task_count,
)
from skytally.session import default_settings

# Marker columns that tell a table it can write the rows without a shuffle.
RANGE_COLUMN = "_range"
AS_STORED_COLUMN = "_as_stored"

# With fewer runs per bucket than this, hashing would fill the buckets unevenly.
_MIN_RUNS_PER_BUCKET = 8


class KeyRanges:
    """Ranges of an integer key, each holding about one task's worth of `rows` and `others` combined.

    No ranges are created if `rows` fits in one task, or if a key is hot, since a range cannot split
    it. The bounds come from a sample and affect only partitioning, never results.
    """

    def __init__(self, key: str, rows: DataFrame, *others: DataFrame) -> None:
        spark = rows.sparkSession
        stats = estimate_key_stats(rows, [key])
        self._key, self._bounds = key, []
        # The rows that a join without ranges must check for hot keys; usually empty.
        self.crowds = rows if stats.has_hot_key else rows.limit(0)
        if stats.has_hot_key or task_count(spark, stats.rows) == 1:
            return
        other_stats = [estimate_key_stats(other, [key]) for other in others]
        if not any(other.has_hot_key for other in other_stats):
            num_tasks = task_count(
                spark, stats.rows + sum(other.rows for other in other_stats)
            )
            sample = union_all(sample_keys(df, [key]) for df in (rows, *others))
            probabilities = [i / num_tasks for i in range(1, num_tasks)]
            self._bounds = sorted(
                set(sample.approxQuantile(key, probabilities, 0.05 / num_tasks))
            )

    @property
    def exist(self) -> bool:
        return bool(self._bounds)

    def place(self, rows: DataFrame) -> DataFrame:
        """Give each range its own partition. An existing `RANGE_COLUMN` must use these ranges."""
        if not self.exist or RANGE_COLUMN in rows.columns:
            return rows
        splits = [-math.inf, *self._bounds, math.inf]
        with_range = Bucketizer(
            splits=splits, inputCol=self._key, outputCol=RANGE_COLUMN
        ).transform(rows)
        with_range = with_range.withColumn(
            RANGE_COLUMN, F.zeroifnull(F.col(RANGE_COLUMN).cast("int"))
        )
        return with_range.repartitionById(len(splits) - 1, RANGE_COLUMN)

    def local(self, keys: Sequence[str]) -> list[str]:
        """Return the keys for joining or grouping the output of `place` without a shuffle."""
        return [*keys, RANGE_COLUMN] if self.exist else list(keys)


@dataclass(frozen=True)
class KeyRuns:
    """Runs of `2 ** bits` consecutive keys, hash-partitioned into buckets.

    Unlike ranges, runs distribute future keys just as evenly, so they work as a storage layout.
    """

    key: str
    buckets: int
    bits: int

    exist = True

    def number(self) -> Column:
        """Return the run id of each row."""
        return F.zeroifnull(F.shiftright(self.key, self.bits))

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by bucket. An existing `RANGE_COLUMN` must use these runs."""
        if RANGE_COLUMN in rows.columns:
            return rows
        return rows.withColumn(RANGE_COLUMN, self.number()).repartition(
            self.buckets, RANGE_COLUMN
        )

    def local(self, keys: Sequence[str]) -> list[str]:
        """Return the keys for joining or grouping the output of `place` without a shuffle."""
        return [*keys, RANGE_COLUMN]


KeyPartitioning = KeyRanges | KeyRuns


def choose_run_bits(rows: DataFrame, key: str, num_buckets: int) -> int | None:
    """Return the largest `bits` whose runs fill buckets evenly, well below the hot key threshold.

    Return None if a single key has too many rows for that. As with ranges, this uses a sample.
    """
    spark = rows.sparkSession
    candidates = sample_keys(rows, [key]).selectExpr(
        key, "explode(sequence(0, 62)) AS bits"
    )
    run_counts = candidates.groupBy(
        "bits", F.expr(f"zeroifnull(shiftright({key}, bits))")
    ).count()
    run_stats = run_counts.groupBy("bits").agg(F.max("count"), F.sum("count")).collect()
    max_sampled_rows = max_group_rows(spark) * sampled_fraction(spark) / 2
    valid_bits = (
        bits
        for bits, largest, total in run_stats
        if largest <= min(max_sampled_rows, total / num_buckets / _MIN_RUNS_PER_BUCKET)
    )
    return max(valid_bits, default=None)


@contextmanager
def as_stored(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Mark rows whose file layout already suits a table for a shuffle-free write in this context.

    The scan is split by row `count`, because a default size-based split holds too many rows to
    sort. Rows that fit in one task are left unmarked, so the table compacts their files.
    """
    num_tasks = task_count(rows.sparkSession, count)
    if num_tasks == 1:
        yield rows
        return
    with default_settings(
        rows.sparkSession, {"spark.sql.files.minPartitionNum": str(num_tasks)}
    ):
        yield rows.withColumn(AS_STORED_COLUMN, F.lit(True))
