"""Exact percentiles of integers with a small range, such as day counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.calendars import cumulative_window


def summarise_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate a histogram per group into its total weight, ``mean``, named percentiles and ``extra_aggs``.

    Uses the nearest-rank method: percentile p is the value at position ceiling(p * n / 100) in ascending
    order, without interpolation. Only the histogram is sorted, so a group may represent any number of rows.
    """
    cumulative_df = histogram_df.withColumns(
        {
            "_upto": F.sum(weight_col).over(cumulative_window(value_col, keys)),
            "_all": F.sum(weight_col).over(Window.partitionBy(*keys)),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col),
        expr(f"sum({value_col} * {weight_col}) / sum({weight_col}) AS mean"),
        *(
            expr(f"min(IF(_upto * 100 >= {p} * _all, {value_col}, NULL)) AS {name}")
            for name, p in percentiles.items()
        ),
        *extra_aggs,
    )
