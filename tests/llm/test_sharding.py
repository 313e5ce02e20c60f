import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm import queries, sharding
from tillhouse.llm.sharding import KeyRange


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions, using dynamic programming."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_max_size(num_items: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[num_items]
        return min(
            max(
                min_max_size(split, num_parts - 1),
                prefix_sums[num_items] - prefix_sums[split],
            )
            for split in range(num_items + 1)
        )

    return min_max_size(len(sizes), num_shards)


def loads(plan_df) -> Counter:
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in collect_rows(plan_df.select("shard", "slot", "size")):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.mark.parametrize(("shards", "split_bits"), [(1, 10), (5, 2), (7, 10)])
def test_plan_minimizes_max_shard_size(spark, monkeypatch, shards, split_bits):
    monkeypatch.setattr(sharding, "_SPLIT_BITS", split_bits)
    rng = random.Random(shards)
    ids = sorted(
        {
            rng.randrange(-(2 ** rng.randrange(1, 63)), 2 ** rng.randrange(1, 63))
            for _ in range(120)
        }
    )
    rows = [(doc_id, f"{doc_id}" + "é" * rng.randrange(200)) for doc_id in ids]
    plan_df = sharding.plan_shards(documents(spark, rows), shards)
    assert max(loads(plan_df).values()) == optimal_max_shard_size(
        [len(text.encode()) + 1 for _, text in rows], shards
    )
    assert [
        doc_id
        for (doc_id,) in collect_rows(plan_df.orderBy("shard", "slot").select("doc_id"))
    ] == ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 400), min_size=1, max_size=30),
    st.integers(1, 9),
)
def test_boundary_search_is_optimal_for_any_group_sizes(sizes, num_shards):
    def make_range(low: int, high: int) -> KeyRange:
        return KeyRange(low, high, sum(sizes[low : high + 1]))

    def bisect_ranges(key_ranges: set[KeyRange]) -> list[KeyRange]:
        splits = ((low, (low + high) // 2, high) for low, high, _ in key_ranges)
        return [
            half
            for low, mid, high in splits
            for half in (make_range(low, mid), make_range(mid + 1, high))
        ]

    boundaries = sharding._find_shard_boundaries(
        bisect_ranges, [make_range(0, len(sizes) - 1)], num_shards
    )
    assert boundaries == sorted(set(boundaries) - {0}) and len(boundaries) < num_shards
    assert max(
        sum(sizes[start:end]) for start, end in pairwise([0, *boundaries, len(sizes)])
    ) == optimal_max_shard_size(sizes, num_shards)


def test_large_groups_preserve_sort_order(spark):
    sizes = [20, 60, 80, 70, 70, 80, 60, 60, 10, 30, 80, 20]
    plan_df = sharding.plan_shards(
        create_docs_with_ids(
            spark, [chr(65 + n) * (size - 1) for n, size in enumerate(sizes)]
        ),
        8,
    )
    assert max(loads(plan_df).values()) == optimal_max_shard_size(sizes, 8) == 100
    assert collect_rows(plan_df.orderBy("shard", "slot").select("doc_id")) == [
        (n,) for n in range(len(sizes))
    ]


def test_skewed_group_gets_own_shard_and_remaining_shards_are_balanced(strained_spark):
    texts = ["same text" if i % 3 == 0 else f"text {i:04}" for i in range(210)]
    plan_df = sharding.plan_shards(create_docs_with_ids(strained_spark, texts), 8)
    assert loads(plan_df) == {0: 700, **dict.fromkeys(range(1, 8), 200)}
    assert all(
        (doc_id % 3 == 0) == (shard == 0)
        for doc_id, shard in collect_rows(plan_df.select("doc_id", "shard"))
    )


def test_edge_case_rows_are_all_written_to_planned_shards_and_slots(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan_df = sharding.plan_shards(docs_df, 12)
    assert sum(loads(plan_df).values()) == sum(
        len((text or "").encode()) + 1 for _, text in make_edge_case_rows()
    )
    sharding.write_shards(docs_df, plan_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    assert collect_multiset(written_df.select("doc_id", "text")) == Counter(
        make_edge_case_rows()
    )
    assert collect_multiset(
        written_df.select("doc_id", "shard", "slot")
    ) == collect_multiset(plan_df.select("doc_id", "shard", "slot"))
    assert (
        written_df.where("coalesce(text, '') = ''").select("shard").distinct().count()
        == 1
    )


def test_corpus_shards_are_balanced_and_duplicates_are_colocated(spark, data_root):
    texts = read_texts_by_id(data_root / "sf0.01")
    plan_df = queries.shard_plan(spark, str(data_root / "sf0.01"))
    shard_sizes = loads(plan_df)
    shards_by_text = defaultdict(set)
    for doc_id, size, checksum, _, shard, _, _ in collect_rows(plan_df):
        assert (size - 1, checksum) == (
            len(texts[doc_id].encode()),
            zlib.crc32(texts[doc_id].encode()),
        )
        shards_by_text[texts[doc_id]].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.05 * sum(shard_sizes.values()) / 8
