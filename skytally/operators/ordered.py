"""Running aggregates and lag over ordered groups of any size.

A window processes each group in a single task. That is the fastest plan for small groups, so it is
used when a sample shows no hot keys. Otherwise the rows are range-partitioned into evenly sized
slices, the window runs within each slice, and a one-row aggregate per slice carries the state over
to the group's later slices. Both plans give the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.operators.skew import repartition_by_row_count, estimate_key_stats
from skytally.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Group rows by `keys` for window operations in ascending `order_by` order.

    Keys must not be null, and `order_by` must be unique within a group. Without keys, all rows
    form one group. `sized_by` is a cheaper table to sample, whose groups are at least as large.
    """
    stats = (
        estimate_key_stats(df if sized_by is None else sized_by, keys) if keys else None
    )
    if stats and not stats.has_hot_key:
        df = repartition_by_row_count(df, keys, stats.rows)
    else:
        partitioned = df.repartitionByRange(*keys, *order_by)
        # Range bounds come from a sample, so materialize the slice ids before using them.
        df = materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
    return OrderedGroups(df, tuple(keys), tuple(order_by))


@dataclass(frozen=True)
class OrderedGroups:
    """Builder returned by `ordered_groups`. Each method adds a column; `rows` gives the result."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order_by: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return replace(self, _rows=self._rows.withColumn(name, value))

    def position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within the group."""
        return self.running_sum(name, F.lit(1))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of a non-null `value` up to and including the current row."""
        local_expr = F.sum(value).over(self._so_far())
        return self._scan(
            name, value, F.sum, local_expr, local_expr + F.zeroifnull(_CARRY_COLUMN)
        )

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum non-null `value` up to and including the current row."""
        local_expr = F.max(value).over(self._so_far())
        return self._scan(
            name, value, F.max, local_expr, F.greatest(local_expr, _CARRY_COLUMN)
        )

    def running_min(self, name: str, value: Column) -> OrderedGroups:
        """Add the minimum non-null `value` up to and including the current row."""
        local_expr = F.min(value).over(self._so_far())
        return self._scan(
            name, value, F.min, local_expr, F.least(local_expr, _CARRY_COLUMN)
        )

    def previous(self, name: str, columns: Sequence[str] = ()) -> OrderedGroups:
        """Add a struct of the previous row's `order_by` and `columns`; null on the first row."""
        row = F.struct(*dict.fromkeys([*self.order_by, *columns]))
        local_expr = F.lag(row).over(self._window())
        return self._scan(
            name, row, F.max, local_expr, F.coalesce(local_expr, _CARRY_COLUMN)
        )

    def total(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of a non-null `value` over the whole group."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        local_expr = F.sum(value).over(self._window().rowsBetween(*full_frame))
        return self._scan(
            name, value, F.sum, local_expr, F.col(_CARRY_COLUMN), full_frame
        )

    def _parts(self) -> list[str]:
        return (
            [*self.keys, _SLICE_COLUMN]
            if _SLICE_COLUMN in self._rows.columns
            else list(self.keys)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._parts()).orderBy(*self.order_by)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _scan(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column | str], Column],
        local_expr: Column,
        combined_expr: Column,
        carry_frame: tuple[int, int] = (Window.unboundedPreceding, -1),
    ) -> OrderedGroups:
        """Add `local_expr` or, if sliced, `combined_expr`, which includes other slices' state."""
        if _SLICE_COLUMN not in self._rows.columns:
            return self.with_column(name, local_expr)
        slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(*carry_frame)
        )
        carry_df = (
            self._rows.groupBy(*self._parts())
            .agg(agg_func(value).alias("_summary"))
            .select(
                *self._parts(),
                agg_func("_summary").over(slice_window).alias(_CARRY_COLUMN),
            )
            .where(F.col(_CARRY_COLUMN).isNotNull())
        )
        joined = self._rows.join(carry_df, self._parts(), "left")
        return replace(
            self, _rows=joined.withColumn(name, combined_expr).drop(_CARRY_COLUMN)
        )
