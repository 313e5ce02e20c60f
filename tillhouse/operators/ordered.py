"""Skew-resistant window functions for groups of any size.

A Spark window sorts each group in a single task, and adaptive query execution cannot split it. A house
account with a third of all orders would become a straggler task. :class:`OrderedGroups` detects such
groups by sampling and range-partitions them into consecutive slices. Each slice is evaluated with a
regular window, and one summary row per slice carries the result across slice boundaries. The result is
identical to that of a regular window, and non-skewed groups incur only the cost of the regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.skew import KeyCounts, find_heavy_keys
from tillhouse.sources.scratch import materialize

MAX_SLICES = 20_000


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the four steps needed to evaluate it per slice.

    ``local`` evaluates the function within a slice, and ``summary`` aggregates a slice to one value.
    ``carried`` computes the value carried over from the other slices' summaries, and ``combine`` merges
    that value with the local result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        count("*"),
        _over_preceding_rows(F.sum),
        _add,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the first row of a group."""
    return _make_offset_function(struct(*columns), lag, max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the last row of a group."""
    return _make_offset_function(struct(*columns), lead, min_by)


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the preceding rows of the group, or zero if there are none."""
    preceding_sum = _over_preceding_rows(F.sum)
    return SlicedWindowFunction(
        lambda window: coalesce(preceding_sum(value, window), lit(0)),
        F.sum(value),
        preceding_sum,
        _add,
    )


def min_before(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum non-null value over the preceding rows of the group."""
    return SlicedWindowFunction(
        lambda window: _over_preceding_rows(F.min)(value, window),
        F.min(value),
        _over_preceding_rows(F.min),
        least,
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum non-null value over the preceding rows of the group."""
    return SlicedWindowFunction(
        lambda window: _over_preceding_rows(F.max)(value, window),
        F.max(value),
        _over_preceding_rows(F.max),
        greatest,
    )


def _make_offset_function(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> SlicedWindowFunction:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_fn(column).over(window)

    return SlicedWindowFunction(
        lambda window: apply_offset(value, window),
        boundary_fn(value, "_position"),
        apply_offset,
        coalesce,
    )


def _over_preceding_rows(
    agg_fn: Callable,
) -> Callable[[Column | str, WindowSpec], Column]:
    return lambda value, window: agg_fn(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _add(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null is a valid key) and sorted by ``order_by`` (ascending, nulls last).

    The ``order_by`` columns should be unique within a group, since tied rows are never split across slices.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        at_most: int | None = None,
        counts: KeyCounts | None = None,
    ) -> "OrderedGroups":
        """Group and sort ``df``. Triggers one job to detect heavy keys, and another to slice their groups, if any.

        Both jobs read ``df``, so materialize it first if it is expensive to compute. Both are skipped if the
        row count bound ``at_most`` rules out heavy keys, and precomputed ``counts`` skip the first.
        """
        sort_order = [asc_nulls_last(column) for column in order_by]
        heavy_keys = find_heavy_keys(df, keys, order_by, at_most, counts)
        if not heavy_keys:
            return cls(df, keys, sort_order, False)

        # Range bounds come from sampling, so materialize the slices: every reader must see the same boundaries.
        sliced_df = materialize(
            df.where(heavy_keys.matches)
            .repartitionByRange(
                min(sum(heavy_keys.pieces), MAX_SLICES), *keys, *sort_order
            )
            .sortWithinPartitions(*keys, *sort_order)
            .withColumns(
                {
                    "_slice": spark_partition_id(),
                    "_position": monotonically_increasing_id(),
                }
            )
        )
        unsliced_df = df.where(~heavy_keys.matches).withColumns(
            {"_slice": lit(-1), "_position": lit(0)}
        )
        return cls(
            unsliced_df.unionByName(sliced_df),
            keys,
            [*sort_order, asc("_position")],
            True,
        )

    def with_columns(self, **window_fns: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        partition_cols = [*self._keys, "_slice"] if self._sliced else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: fn.local(window) for name, fn in window_fns.items()}
        )
        if not self._sliced:
            return replace(self, _rows=df)

        carry_cols = {name: f"_carried_{name}" for name in window_fns}
        cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_df = (
            self._rows.where("_slice >= 0")
            .groupBy(*partition_cols)
            .agg(*(fn.summary.alias(name) for name, fn in window_fns.items()))
            .select(
                *partition_cols,
                *(
                    fn.carried(col(name), cross_slice_window).alias(carry_cols[name])
                    for name, fn in window_fns.items()
                ),
            )
        )
        # Safe to broadcast: at most MAX_SLICES + MAX_HEAVY_KEYS rows, since each boundary splits only one group.
        df = null_safe_join(df, broadcast(carry_df), partition_cols, "left")
        combined_cols = {
            name: fn.combine(col(name), col(carry_cols[name]))
            for name, fn in window_fns.items()
        }
        return replace(
            self, _rows=df.withColumns(combined_cols).drop(*carry_cols.values())
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter rows by ``condition``. Window functions added afterwards see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_position")
