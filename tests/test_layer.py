import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.support import collect_multiset
from tillhouse.errors import ConcurrentWriteError
from tillhouse.session import run_concurrently
from tillhouse.sources import layer as layer_module
from tillhouse.sources.catalog import Views
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.layer import Layer
from tillhouse.sources.scratch import materialize, get_shared_folder
from tillhouse.sources.storage import Location


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key string, value int")


def test_multi_table_transaction_is_atomic(spark, layer, pairs):
    with layer.transaction() as txn:
        txn.replace_all({"a": pairs(("x", 1)), "b": pairs(("y", 2))})
    failing_df = spark.range(9).selectExpr(
        "'z' AS key", "IF(id = 7, raise_error('no'), 3) AS value"
    )
    with pytest.raises(SparkRuntimeException), layer.transaction() as txn:
        txn.replace("a", pairs(("new", 9)))
        txn.replace("b", failing_df)
    reopened = Layer(layer.location)
    assert (
        collect_multiset(reopened.read("a")),
        collect_multiset(reopened.read("b")),
    ) == ({("x", 1): 1}, {("y", 2): 1})


def test_writes_are_invisible_until_committed_and_snapshots_are_immutable(layer, pairs):
    with layer.transaction() as txn:
        txn.replace("a", pairs(("old", 1)))
    old_snapshot = layer.snapshot()
    reader = Layer(layer.location)
    with layer.transaction() as txn:
        txn.replace("a", pairs(("new", 2)))
        assert collect_multiset(txn.read("a")) == {("new", 2): 1}
        assert collect_multiset(reader.read("a")) == {("old", 1): 1}
    assert collect_multiset(reader.read("a")) == {("new", 2): 1}
    assert collect_multiset(old_snapshot.read("a")) == {("old", 1): 1}
    assert len(layer.unused_folders()) == 1


def test_concurrent_write_rejects_second_commit(layer, pairs):
    with pytest.raises(ConcurrentWriteError), layer.transaction() as slow_txn:
        slow_txn.replace("a", pairs(("slow", 1)))
        with Layer(layer.location).transaction() as fast_txn:
            fast_txn.replace("a", pairs(("fast", 2)))
    assert collect_multiset(layer.read("a")) == {("fast", 2): 1}


def test_apply_once_is_idempotent_per_batch(layer, pairs):
    applied = [
        Layer(layer.location).apply_once(
            n, lambda txn, n=n: txn.append("a", pairs(("batch", n)))
        )
        for n in (0, 0, 1, 0)
    ]
    assert applied == [True, False, True, False]
    assert collect_multiset(layer.read("a")) == {("batch", 0): 1, ("batch", 1): 1}


def test_append_rejects_missing_column(layer, pairs):
    with pytest.raises(AnalysisException, match="value"), layer.transaction() as txn:
        txn.append("a", pairs(("x", 1)))
        txn.append("a", pairs(("y", 2)).drop("value"))


def test_replace_overwrites_all_partitions_and_keeps_null_partition(layer, pairs):
    for _ in range(2):
        with layer.transaction() as txn:
            txn.replace("a", pairs(("x", 1), (None, 2)), partition_by=["key"])
    assert collect_multiset(layer.read("a")) == {("x", 1): 1, (None, 2): 1}


def test_upserts_and_appends_match_in_memory_reference_across_compactions(
    layer, pairs, monkeypatch
):
    monkeypatch.setattr(layer_module, "MAX_PARTS", 3)
    rng = random.Random(4)
    keys = [None, "", *"abcdefgh"]
    rows_by_key, appended_rows = {}, Counter()
    layer.register(Views("compacted"))
    for step in range(12):
        rows = [
            (rng.choice(keys), step)
            for _ in range(30 if step == 0 else rng.randrange(6))
        ]
        deleted_keys = rng.sample(keys, 2)
        with layer.transaction() as txn:
            result = txn.upsert(
                "keyed",
                pairs(*rows),
                ["key"],
                remove=pairs(*((key, 0) for key in deleted_keys)),
            )
            txn.append("log", pairs(*rows))
        assert collect_multiset(result) == Counter(rows)
        appended_rows.update(rows)
        rows_by_key |= dict.fromkeys(deleted_keys, []) | {
            key: [row for row in rows if row[0] == key] for key, _ in rows
        }
        assert collect_multiset(layer.read("keyed")) == Counter(
            row for group in rows_by_key.values() for row in group
        )
        assert collect_multiset(
            layer.location.spark.table("compacted.keyed")
        ) == collect_multiset(layer.read("keyed"))
    assert (
        collect_multiset(layer.location.spark.table("compacted.log")) == appended_rows
    )
    result = Layer(layer.location).snapshot()
    assert collect_multiset(result.read("log")) == appended_rows
    assert (result.row_count("log"), result.row_count("keyed")) == (
        appended_rows.total(),
        sum(map(len, rows_by_key.values())),
    )
    assert all(len(table.parts) <= 3 for table in result.tables.values())


def test_intermediate_results_are_deleted_when_their_transaction_ends(
    spark, layer, pairs
):
    outer_df = materialize(pairs(("kept", 1)))
    with layer.transaction() as txn:
        inner_dfs = run_concurrently(
            lambda: materialize(pairs(("x", 2))), lambda: materialize(pairs(("y", 3)))
        )
        txn.replace("a", outer_df.union(inner_dfs[0]).union(inner_dfs[1]))
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (outer_df, *inner_dfs)
    ] == [True, False, False]
    assert layer.read("a").count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark).path == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
