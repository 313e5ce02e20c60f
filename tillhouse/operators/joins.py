"""Many-to-one joins between a large DataFrame and a lookup table with one row per join key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.skew import (
    HeavyKeys,
    KeyCounts,
    find_heavy_keys,
    find_heavy_keys_from_sizes,
)
from tillhouse.sources.scratch import materialize

MAX_SALTS = 1_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] = (),
    how: str = "inner",
    at_most: int | None = None,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, salting heavy keys to avoid skew. ``how`` is inner, left, semi or anti.

    Triggers a job to sample ``df``, unless ``counts`` is provided or the row count bound ``at_most`` rules out
    heavy keys. Rows with a heavy key are salted by a hash of ``salt_cols``, and only the matching rows of
    ``lookup_df`` are replicated. Adaptive query execution (AQE) alone can miss this skew: it measures compressed
    bytes, and a repeated key compresses very well. Without ``salt_cols``, the salt comes from a generated row id,
    which also distributes duplicate rows.
    """
    if not salt_cols:
        indexed_df = df.withColumn("_row", monotonically_increasing_id())
        return salted_join(
            indexed_df, lookup_df, keys, ["_row"], how, at_most, counts
        ).drop("_row")
    return _join_with_salt(
        df,
        lookup_df,
        keys,
        salt_cols,
        how,
        find_heavy_keys(df, keys, salt_cols, at_most, counts),
    )


def salted_join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner join ``df`` with its aggregate, salting by the group sizes in ``size_col`` instead of sampling."""
    observation = Observation()
    agg_df = materialize(
        agg_df.observe(
            observation, F.sum(size_col).alias("total"), F.max(size_col).alias("most")
        )
    )
    heavy_keys = find_heavy_keys_from_sizes(
        agg_df,
        keys,
        size_col,
        observation.get["total"] or 0,
        observation.get["most"] or 0,
    )
    return _join_with_salt(df, agg_df, keys, salt_cols, "inner", heavy_keys)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_cols: tuple[str, str],
    at_most: int | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. ``id_cols`` names the left and right row id columns."""
    heavy_keys = find_heavy_keys(left, keys, id_cols[:1], at_most)
    if not heavy_keys:
        return salted_join(right, left, keys, id_cols[1:], at_most=at_most)
    remaining_df = salted_join(
        right.where(~heavy_keys.matches),
        left.where(~heavy_keys.matches),
        keys,
        id_cols[1:],
    )
    return remaining_df.unionByName(
        _join_with_salt(
            left.where(heavy_keys.matches),
            right,
            keys,
            id_cols[:1],
            "inner",
            heavy_keys,
        )
    )


def _join_with_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
    heavy_keys: HeavyKeys | None,
) -> DataFrame:
    if not heavy_keys:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(
        heavy_keys.matches, min(heavy_keys.pieces[0], MAX_SALTS)
    ).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on ``keys`` using null-safe equality. ``how`` is inner, left, semi or anti.

    Triggers no job and leaves skew handling to AQE, which cannot split a join that reuses an
    aggregate's partitioning. Null-safe keys are hashed differently, so even if ``lookup_df`` is an
    aggregate on the same keys, each side gets its own shuffle and a skewed partition can be split.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
