"""Exact order statistics per group, computed from value counts instead of collected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.ordered import ordered_groups

GROUP_SIZE_COLUMN = "group_size"


def values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each group's `group_size` and its value at each named rank, in ascending order.

    `histogram` has one row per group and value, with a `count`. Ranks are 1-based and may
    refer to `group_size` and to columns that are constant within a group.
    """
    groups = ordered_groups(histogram, keys, [value_column], sized_by)
    ranked = (
        groups.total(GROUP_SIZE_COLUMN, F.col("count"))
        .running_sum("_through", F.col("count"))
        .rows
    )
    rank_aggs = (
        F.min(F.when(F.col("_through") >= rank, F.col(value_column))).alias(name)
        for name, rank in ranks.items()
    )
    return ranked.groupBy(*keys, GROUP_SIZE_COLUMN).agg(*rank_aggs)


def nearest_rank(percent: int) -> Column:
    """Return the rank of a percentile, ceil(n * percent / 100), using integer arithmetic."""
    return F.expr(f"({GROUP_SIZE_COLUMN} * {percent:d} + 99) div 100")


def medians(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return `group_size` and `median` per group, averaging the middle two for an even count."""
    middle_ranks = {
        "_low": nearest_rank(50),
        "_high": F.expr(f"{GROUP_SIZE_COLUMN} div 2 + 1"),
    }
    median = (F.col("_low") + F.col("_high")) / 2
    middle_values = values_at_ranks(
        histogram, keys, value_column, middle_ranks, sized_by
    )
    return middle_values.select(*keys, GROUP_SIZE_COLUMN, median.alias("median"))
