"""Deduplication to one row per key.

These use aggregations rather than windows: partial aggregation reduces each key to one candidate
before the shuffle, so even for a key with a billion versions a reducer receives at most one row per
map task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, then by the other columns; nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, then by the other columns; nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    selected = df.groupBy(*keys).agg(agg_func(F.struct(*sort_columns)).alias("_winner"))
    return selected.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )
