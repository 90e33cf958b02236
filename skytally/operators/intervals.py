"""As-of lookup over the intervals that cover a point, without enumerating all matching pairs.

A range join would produce a row for every matching interval and point, which is quadratic where
many overlap. Instead, the axis is split into dyadic blocks of 1, 2, 4, ... units. An interval is
the union of at most two blocks of each size, and a point lies in one block of each size. Within a
block every interval covers every point, so a single pass in time order resolves all of its points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import union_all
from skytally.operators.ordered import ordered_groups


def find_latest_covering_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """Return the `id` of the latest covering interval for each distinct point that has a match.

    `points` has the keys, `position` and `time`. `intervals` has the keys, `first`, `last`, `time`
    and `id`. Positions are integers, and no interval may span more than `longest` of them. An
    interval matches if the keys are equal, `first <= position <= last`, and its time is not after
    the point's. The match with the latest time is selected, breaking ties by smallest id.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(longest.bit_length() - 1)))
    # At each level, the interval fully contains blocks low to high - 1. The two boundary blocks
    # are needed only if the next level's blocks do not cover them.
    low = F.expr("-shiftright(-first, level)")
    high = F.expr("shiftright(last + 1, level)")
    boundary_blocks = F.array(
        F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1)
    )
    block_keys = [*keys, "level", "block"]

    interval_blocks = (
        intervals.withColumn("level", level)
        .where(low < high)
        .withColumn("block", F.explode(boundary_blocks))
        .where(F.col("block").isNotNull())
    )
    point_blocks = (
        points.select(*keys, "position", "time")
        .withColumn("level", level)
        .withColumn("block", F.expr("shiftright(position, level)"))
    )
    entries = union_all(
        [interval_blocks.select(*block_keys, "time", "id"), point_blocks]
    )
    timeline = entries.groupBy(*block_keys, "time", "position").agg(
        F.min("id").alias("id")
    )

    # Intervals have a null position, so they sort before points with the same time.
    candidate = F.when(
        F.col("id").isNotNull(), F.struct("time", F.bitwise_not("id").alias("rank"))
    )
    blocks = ordered_groups(
        timeline, block_keys, ["time", "position"], sized_by=entries
    )
    matches = blocks.running_max("best", candidate).rows.dropna(
        subset=["position", "best"]
    )
    latest_id = F.bitwise_not(F.max("best")["rank"])
    return matches.groupBy(*keys, "position", "time").agg(latest_id.alias("id"))
