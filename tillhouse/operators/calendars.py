"""Operators for time series that are already aggregated by day or month.

Their size depends on the date range rather than on sales volume, so they are safe to sort in a single task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from tillhouse.functions.times import months_apart


def whole_series_window() -> WindowSpec:
    """Return an unpartitioned window over all rows of a series."""
    return Window.partitionBy()


def cumulative_window(
    period_col: str, partition_by: Sequence[Column | str] = ()
) -> WindowSpec:
    """Return a window from the first period up to and including the current one."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_periods(
    series: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    partition_by: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Fill missing days or months in a time series, with zero in all measure columns.

    Each ``partition_by`` group is filled from its first period to its last, or to ``until`` if given.
    ``until`` may be a window expression; rows after it are dropped.
    """
    period_diff, add_periods = (
        (datediff, date_add) if unit == "day" else (months_apart, add_months)
    )
    measure_fields = [
        field
        for field in series.schema
        if field.name not in (period_col, *partition_by)
    ]
    if until is not None:
        series = series.withColumn("_until", until).where(
            col(period_col) <= col("_until")
        )
    next_period = lead(period_col).over(
        Window.partitionBy(*partition_by).orderBy(period_col)
    )
    periods_to_end = lit(0) if until is None else period_diff("_until", period_col)
    exploded = series.withColumn("_next", next_period).withColumn(
        "_step",
        explode(
            sequence(
                lit(0), coalesce(period_diff("_next", period_col) - 1, periods_to_end)
            )
        ),
    )
    return exploded.select(
        *partition_by,
        add_periods(period_col, "_step").alias(period_col),
        *(
            expr(
                f"CAST(IF(_step = 0, `{field.name}`, 0) AS {field.dataType.simpleString()}) AS `{field.name}`"
            )
            for field in measure_fields
        ),
    )
