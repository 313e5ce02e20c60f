"""Split a corpus into shards of near-equal byte size using minimax contiguous partitioning.

Identical texts form a group that is never split. Groups are ordered by their smallest ``doc_id`` (the sort key,
stored in ``place``), and that order is split into contiguous shards so as to minimize the largest shard. A binary
search finds the minimum capacity at which greedy packing stays within the requested number of shards.

The search runs on byte totals for a few key ranges rather than on individual groups. These give lower and upper
bounds on the optimal capacity, and Spark subdivides only the ranges that may contain a shard boundary until the
bounds converge. Driver memory therefore scales with the number of shards, not with the corpus.

A group that exceeds the capacity gets its own shard at its position in the order. No choice of boundaries could
shrink that shard, so the search goes on to balance the others. With fewer groups than shards, the trailing shards
are empty. A row's size is its UTF-8 byte length plus one; null and empty texts form one group. Groups with the same
smallest id stay together, and a group without any id uses its hash as the sort key.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from tillhouse.llm.documents import (
    compute_doc_key,
    pack_columns,
    stored_doc_key,
    text_or_empty,
    unpack_columns,
)
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import OrderedGroups, row_number
from tillhouse.sources.scratch import materialize

# A key range is split into at most 2 ** _SPLIT_BITS subranges.
_SPLIT_BITS = 10


class KeyRange(NamedTuple):
    """An inclusive range of sort keys from ``low`` to ``high``, with the total byte size of its groups."""

    low: int
    high: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.low < self.high


def plan_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and 0-based ``slot`` in it."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + 1
    checksum = crc32(text_or_empty().cast("binary"))
    rows = docs.select(
        compute_doc_key().alias("doc"), size.alias("size"), checksum.alias("text_crc32")
    )
    rows = materialize(rows.select("doc.*", "size", "text_crc32"))
    group_keys = ["text_hash", "text_crc32", "size"]
    sort_key = coalesce(F.min("doc_id"), col("text_hash")).alias("place")
    groups = materialize(
        rows.groupBy(*group_keys).agg(sort_key, F.sum("size").alias("bytes"))
    )
    key_sizes = materialize(groups.groupBy("place").agg(F.sum("bytes").alias("bytes")))

    boundaries = lit(
        _find_shard_boundaries(
            partial(_split_ranges, key_sizes),
            _compute_range_stats(key_sizes, col("place") < 0),
            num_shards,
        )
    ).cast("array<long>")
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= col("place")))
    assigned = salted_join(
        rows, groups.select(*group_keys, "place", shard.alias("shard")), group_keys
    )
    # Add a unique row id as a tiebreaker for otherwise identical rows.
    assigned = materialize(assigned.withColumn("tie", monotonically_increasing_id()))
    ordered = OrderedGroups.of(
        assigned, ["shard"], ["place", "text_hash", "doc_id", "tie"]
    )
    numbered = ordered.with_columns(number=row_number()).rows
    return numbered.selectExpr(
        "doc_id", "text_hash", "size", "text_crc32", "shard", "number - 1 AS slot"
    )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Multiple tasks write each shard. If rows share an id and text, an arbitrary one is written in place of each.
    """
    assignments = plan.select(stored_doc_key().alias("doc"), "shard", "slot")
    rows = salted_join(
        assignments, pack_columns(docs).dropDuplicates(["doc"]), ["doc"], ["slot"]
    )
    rows = unpack_columns(rows, shard=col("shard"), slot=col("slot"))
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def _find_shard_boundaries(
    subdivide: Callable[[set[KeyRange]], list[KeyRange]],
    stretches: list[KeyRange],
    num_shards: int,
) -> list[int]:
    """Return the first sort key of every shard except the first."""
    while True:
        # Allowing a boundary anywhere inside a divisible range gives a lower bound; forbidding it gives an upper bound.
        lower, optimistic_stops = _find_min_capacity(
            stretches, num_shards, cut_inside=True
        )
        upper, stops = _find_min_capacity(stretches, num_shards, cut_inside=False)
        # A range at least as large as a shard may contain a single oversized group that needs only one shard.
        large_ranges = {
            key_range
            for key_range in stretches
            if key_range.divisible and key_range.size >= lower
        }
        if lower == upper and not large_ranges:
            return [stretches[stop].low for stop in stops]
        candidate_indices = {
            stop + offset for stop in optimistic_stops for offset in (-1, 0, 1)
        } | set(stops)
        ranges_to_split = large_ranges | {
            key_range
            for index, key_range in enumerate(stretches)
            if index in candidate_indices and key_range.divisible
        }
        stretches = sorted({*stretches, *subdivide(ranges_to_split)} - ranges_to_split)


def _find_min_capacity(
    stretches: Sequence[KeyRange], num_shards: int, cut_inside: bool
) -> tuple[int, list[int]]:
    """Return the minimum feasible shard capacity and the indices of the ranges where the boundaries then fall."""
    offsets = list(accumulate((key_range.size for key_range in stretches), initial=0))

    def pack_greedily(capacity: int) -> list[int]:
        stops, packed_bytes = [], 0
        while len(stops) < num_shards and (
            stop := bisect_right(offsets, packed_bytes + capacity) - 1
        ) < len(stretches):
            is_divisible = stretches[stop].divisible
            stop += not is_divisible and offsets[stop] == packed_bytes
            if stop == len(stretches):
                break
            stops.append(stop)
            packed_bytes = (
                packed_bytes + capacity
                if is_divisible and cut_inside
                else offsets[stop]
            )
        return stops

    capacity = bisect_left(
        range(offsets[-1] + 1),
        True,
        key=lambda candidate: len(pack_greedily(candidate)) < num_shards,
    )
    return capacity, pack_greedily(capacity)


def _split_ranges(atoms: DataFrame, stretches: set[KeyRange]) -> list[KeyRange]:
    """Split each key range on the bits that follow the common prefix of its sort keys."""
    prefixes = defaultdict(list)
    for low, high, _ in stretches:
        prefixes[(low ^ high).bit_length()].append(low >> (low ^ high).bit_length())
    bucket_exprs = []
    for suffix_bits, prefix_values in prefixes.items():
        shift = max(suffix_bits - _SPLIT_BITS, 0)
        bucket_exprs.append(
            when(
                shiftright("place", suffix_bits).isin(prefix_values),
                shiftleft(shiftright("place", shift), shift),
            )
        )
    return _compute_range_stats(atoms, coalesce(*bucket_exprs))


def _compute_range_stats(atoms: DataFrame, bucket: Column) -> list[KeyRange]:
    stats = (
        atoms.where(bucket.isNotNull())
        .groupBy(bucket)
        .agg(F.min("place"), F.max("place"), F.sum("bytes"))
    )
    return sorted(KeyRange(*row[1:]) for row in stats.collect())
