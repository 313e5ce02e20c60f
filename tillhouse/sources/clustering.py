"""Look up a batch's keys in a large table without shuffling the table.

Rows are sorted by a clustering column and written in small Parquet pages. Parquet stores min/max statistics per
page, and Spark skips the pages that a predicate rules out. The keys of a small batch are therefore pushed down as a
predicate. Those of a larger batch stay on the executors and are built into a Bloom filter applied during the scan.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from tillhouse.operators.bloom import might_contain

PAGE_ROWS = 500

# Smaller tables are scanned in full, which is faster than inspecting the keys first.
MIN_PRUNED_ROWS = 100_000
# Maximum number of keys to inline in a predicate.
MAX_FILTER_KEYS = 512

_KEYS_PER_LIST = 8


def repartition_by_salted_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition by ``column``, salting with a row hash to spread hot keys across adjacent partitions."""
    return df.repartitionByRange(column, F.hash(*df.columns))


def build_key_filter(
    keys_df: DataFrame, table_row_count: int, even_if_small: bool = False
) -> tuple[Column, bool]:
    """Build a null-safe scan predicate that keeps rows whose key is in the single-column ``keys_df``.

    Returns the predicate and whether it is exact. If it is not, the caller must also join with the keys.
    """
    (column,) = keys_df.columns
    if table_row_count < MIN_PRUNED_ROWS and not even_if_small:
        return lit(True), False
    (approx_key_count,) = keys_df.agg(approx_count_distinct(column)).first()
    if approx_key_count <= MAX_FILTER_KEYS:
        values = [
            value
            for (value,) in keys_df.distinct().limit(MAX_FILTER_KEYS + 1).collect()
        ]
        if len(values) <= MAX_FILTER_KEYS:
            return _build_in_predicate(col(column), values), True
    return might_contain(keys_df, col(column), approx_key_count), False


def _build_in_predicate(column: Column, values: list) -> Column:
    """Build a balanced OR tree of short IN lists. One long list would be pushed down only as a min/max range."""
    if len(values) > _KEYS_PER_LIST:
        return _build_in_predicate(column, values[::2]) | _build_in_predicate(
            column, values[1::2]
        )
    non_null_values = [value for value in values if value is not None]
    return reduce(
        or_,
        [column.isNull()] * (len(non_null_values) < len(values)),
        column.isin(non_null_values),
    )
