"""Tests that data skipping lets a small key lookup scan only a fraction of a large clustered table."""

import pytest

from tests.support import collect_multiset
from tillhouse.sources import clustering
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.layer import Layer
from tillhouse.sources.scratch import new_scratch_path

ROWS = 300_000


@pytest.fixture(scope="module")
def stored(spark):
    df = spark.range(ROWS).selectExpr(
        "IF(id > 1, md5(string(id)), NULL) AS key", "id AS value"
    )
    layer = Layer(new_scratch_path(spark, "test"))
    with layer.transaction() as txn:
        txn.replace("table", df, cluster_by="key")
        txn.upsert(
            "table",
            df.where("value BETWEEN 2 AND 9").selectExpr("key", "-value AS value"),
            ["key"],
        )
    return Layer(layer.location).snapshot()


def count_scanned_rows(df) -> int:
    """Return the total number of rows output by the scan nodes of an executed query."""

    def sum_scan_rows(plan) -> int:
        node_name = plan.nodeName()
        if node_name.startswith("Scan"):
            return plan.metrics().apply("numOutputRows").value()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return sum_scan_rows(
                plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
            )
        return sum(
            sum_scan_rows(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_key_lookup_skips_most_pages_and_returns_same_rows_above_filter_limit(
    spark, stored, monkeypatch
):
    keys_df = spark.range(0, 40).selectExpr("IF(id > 0, md5(string(id)), NULL) AS key")
    expected = sorted([0, 1, *range(-9, -1), *range(10, 40)])
    pruned_df = stored.read("table", keys_df)
    assert sorted(row.value for row in pruned_df.collect()) == expected
    assert 0 < count_scanned_rows(pruned_df) < ROWS / 10

    monkeypatch.setattr(clustering, "MAX_FILTER_KEYS", 5)
    assert collect_multiset(stored.read("table", keys_df)) == collect_multiset(
        pruned_df
    )


def test_empty_key_set_returns_no_rows(spark, stored):
    assert stored.read("table", create_small_df(spark, [], "key string")).count() == 0
