"""Offsets for contiguous numbering across partitions without a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_shard_offsets(sizes: DataFrame) -> DataFrame:
    """Return `shard` and `shard_start`, the cumulative `size` of all preceding shards.

    A shard is the output of one task, so the window and the result have one row per task.
    """
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    return totals.select(
        "shard", F.zeroifnull(F.sum("size").over(preceding_window)).alias("shard_start")
    )
