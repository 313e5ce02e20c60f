"""Data skew detection: find the heavy keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, desc, expr

# A key is heavy if its row count exceeds this setting.
MAX_GROUP_ROWS_SETTING = "spark.tillhouse.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Cap on the number of heavy keys. Any key beyond the cap holds at most 0.1% of the rows.
MAX_HEAVY_KEYS = 1_000

# Keys with this few rows are never worth splitting across tasks.
_MIN_HEAVY_KEY_ROWS = 64

# The sampling rate is chosen so that a key at the threshold is sampled about this many times.
_SAMPLES_PER_HEAVY_KEY = 1_000
# Every task reports its partial observed metrics, so cap the total number of rows that an observer samples.
_OBSERVER_SAMPLE_ROWS = _SAMPLES_PER_HEAVY_KEY * MAX_HEAVY_KEYS


@dataclass(frozen=True)
class HeavyKeys:
    """A predicate matching rows with a heavy key, and the number of tasks each key needs, in descending order."""

    matches: Column
    pieces: list[int]


class KeyCounts(NamedTuple):
    """A table's row count, and the hash and estimated row count of each heavy key, largest first."""

    rows: int
    largest: Sequence[Sequence[int]]


class HeavyKeyObserver:
    """Detects heavy keys while ``watched`` is written, saving each downstream join or window a sampling job."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], sample_by: Sequence[str], at_most: int
    ):
        self._limit = _limit(df)
        self._seen = Observation()
        self._stride = max(
            self._limit // _SAMPLES_PER_HEAVY_KEY, at_most // _OBSERVER_SAMPLE_ROWS, 1
        )
        sampled_key_sql = f"IF({_sample_predicate_sql(sample_by, self._stride)}, {_key_hash_sql(keys)}, NULL)"
        metric_exprs = (
            "count(*) AS rows",
            f"approx_top_k({sampled_key_sql}, {MAX_HEAVY_KEYS}) AS largest",
        )
        self.watched = df.observe(self._seen, *map(expr, metric_exprs))

    @property
    def counts(self) -> KeyCounts:
        """Return the observed key counts, blocking until ``watched`` has been written."""
        metrics = self._seen.get
        estimates = (
            [key_hash, count * self._stride]
            for key_hash, count in metrics["largest"]
            if key_hash is not None
        )
        return KeyCounts(
            metrics["rows"],
            [estimate for estimate in estimates if estimate[1] > self._limit],
        )


def find_heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    sample_by: Sequence[str],
    at_most: int | None = None,
    counts: KeyCounts | None = None,
) -> HeavyKeys | None:
    """Detect heavy keys by sampling, or return None if there are none. Null is treated as a regular key.

    The ``sample_by`` columns should be unique within a key. Callers use the result only to distribute
    work, so a bad estimate affects performance but never correctness. No job is triggered if precomputed
    ``counts`` are provided, or if the row count bound ``at_most`` rules out heavy keys.
    """
    threshold = _limit(df)
    hash_sql = _key_hash_sql(keys)
    if counts is not None:
        top_keys = counts.largest
    elif at_most is not None and at_most <= threshold:
        top_keys = []
    else:
        stride = max(threshold // _SAMPLES_PER_HEAVY_KEY, 1)
        sizes_df = (
            df.where(_sample_predicate_sql(sample_by, stride))
            .groupBy(expr(hash_sql))
            .agg(expr(f"count(*) * {stride} AS n"))
        )
        top_keys = (
            sizes_df.where(col("n") > threshold)
            .orderBy(desc("n"))
            .limit(MAX_HEAVY_KEYS)
            .collect()
        )
    return _build_heavy_keys(hash_sql, top_keys, threshold)


def find_heavy_keys_from_sizes(
    agg_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    total_rows: int,
    max_size: int,
) -> HeavyKeys | None:
    """Detect heavy keys from the exact group sizes in ``size_col``, given their sum and maximum.

    Since there is no sampling error, a key is heavy as soon as it exceeds the average shuffle partition size.
    """
    avg_partition_rows = total_rows // int(
        agg_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = min(_limit(agg_df), max(avg_partition_rows, _MIN_HEAVY_KEY_ROWS))
    hash_sql = _key_hash_sql(keys)
    top_keys_df = (
        agg_df.where(col(size_col) > threshold)
        .selectExpr(hash_sql, size_col)
        .orderBy(desc(size_col))
        .limit(MAX_HEAVY_KEYS)
    )
    return (
        _build_heavy_keys(hash_sql, top_keys_df.collect(), threshold)
        if max_size > threshold
        else None
    )


def _build_heavy_keys(
    hash_sql: str, top_keys: Sequence[Sequence[int]], threshold: int
) -> HeavyKeys | None:
    if not top_keys:
        return None
    hashes = ", ".join(f"{key_hash}L" for key_hash, _ in top_keys)
    return HeavyKeys(
        expr(f"{hash_sql} IN ({hashes})"),
        [math.ceil(count / threshold) for _, count in top_keys],
    )


def _limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _sample_predicate_sql(sample_by: Sequence[str], stride: int) -> str:
    """Build a hash-based sampling predicate. Unlike DataFrame.sample, it is pushed down below joins and aggregates."""
    return f"hash({', '.join(sample_by)}) < {2**32 // stride - 2**31}"
