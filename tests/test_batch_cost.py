"""Tests for the shuffle and scan cost of applying an update batch to a large table, with auto-broadcast disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64
from tests.events import recorded
from tests.support import collect_multiset, new_session
from tillhouse import schemas
from tillhouse.changes.incremental import IncrementalRetention, IncrementalRevenue
from tillhouse.operators import bloom
from tillhouse.plans.marts import customer_retention, daily_revenue
from tillhouse.plans.staging import parse_orders
from tillhouse.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.sources.layer import Layer
from tillhouse.sources.replay import Replay
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.streaming.payments import hourly_payments
from tillhouse.streaming.sink import Sink


@pytest.fixture(scope="module")
def spark(spark):
    return new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def orders(
    ids_df: DataFrame, day_expr: str = "id % 700", status: str = "delivered"
) -> DataFrame:
    timestamp_expr = (
        f"string(DATE '2022-01-01' + int({day_expr})) AS order_purchase_timestamp"
    )
    columns = (
        "md5(string(id)) AS order_id",
        "'house' AS customer_id",
        f"'{status}' AS order_status",
        timestamp_expr,
    )
    return ids_df.selectExpr(*columns).to(ORDERS.schema)


def payments(ids_df: DataFrame) -> DataFrame:
    return ids_df.selectExpr(
        "md5(string(id)) AS order_id", "id % 97 AS payment_value"
    ).to(PAYMENTS.schema)


def updates(df: DataFrame, dataset: schemas.Dataset) -> DataFrame:
    cdc_columns = {
        "update_id": xxhash64(*df.columns),
        "changed_at": expr("TIMESTAMP_NTZ '2024-07-01'"),
    }
    return materialize(
        df.withColumns(cdc_columns).to(schemas.change_feed_schema(dataset))
    )


@pytest.mark.parametrize("page", [1 << 16, 64])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, page
):
    monkeypatch.setattr(bloom, "_WORDS_PER_PAGE", page)
    df = spark.range(200_000).selectExpr(
        "id", "IF(id > 0, md5(string(id)), NULL) AS key"
    )
    filtered_df = df.where(
        bloom.might_contain(df.where("id < 5000").select("key"), col("key"), 5_000)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000
    assert false_positives < 0.01 * 195_000


def test_heavily_duplicated_update_does_not_cause_task_skew(spark, layer):
    duplicated_df = updates(
        payments(spark.range(60_000).selectExpr("IF(id < 100, id, 0) AS id")), PAYMENTS
    )
    replay = Replay.shuffled(duplicated_df, 1)
    replay.release(0)
    with recorded(spark) as metrics:
        hourly_payments(replay.stream(), Sink(layer)).awaitTermination()
    assert collect_multiset(layer.read("hourly_payments").select("payment_count")) == {
        (100,): 1
    }
    assert max(metrics.received) < 100


def test_updating_ten_thousand_keys_avoids_full_table_shuffle(spark):
    ids_df = spark.range(1_000_000)
    job = IncrementalRevenue(Layer(new_scratch_path(spark, "test")))
    job.build(orders(ids_df), payments(ids_df))
    canceled_df = orders(spark.range(10_000), status="canceled")
    redated_df = orders(spark.range(10_000, 20_000), "800")
    payment_dfs = [
        payments(spark.range(start, start + 10_000)) for start in (0, 10_000)
    ]
    for batch_id, changed_df in enumerate([canceled_df, redated_df]):
        batch = updates(changed_df, ORDERS), updates(payment_dfs[batch_id], PAYMENTS)
        with recorded(spark) as metrics:
            job.apply(batch_id, *batch)
        assert not metrics.steps("BroadcastExchange") and not metrics.steps(
            "CollectLimit"
        )
        # A full shuffle of either table alone would be a million rows.
        assert sum(metrics.shuffled) < 400_000

    merged_df = orders(ids_df.where("id >= 20000")).union(redated_df)
    assert collect_multiset(job.read()) == collect_multiset(
        daily_revenue(
            parse_orders(merged_df),
            payments(ids_df).union(payment_dfs[0]).union(payment_dfs[1]),
        )
    )


def test_new_or_slightly_late_order_for_hot_customer_avoids_full_history_scan(spark):
    history_df = orders(spark.range(300_000))
    hot_customer_df = spark.sql(
        "SELECT 'house' AS customer_id, 'shop' AS customer_unique_id"
    ).to(CUSTOMERS.schema)
    job = IncrementalRetention(Layer(new_scratch_path(spark, "test")))
    job.build(history_df, hot_customer_df)
    for batch_id, day_expr in enumerate(["701", "698"]):
        new_order_df = orders(spark.range(-1 - batch_id, -batch_id), day_expr)
        batch = (
            updates(new_order_df, ORDERS),
            updates(hot_customer_df.limit(0), CUSTOMERS),
        )
        history_df = history_df.union(new_order_df)
        with recorded(spark) as metrics:
            job.apply(batch_id, *batch)
        assert sum(metrics.scanned) < 30_000
    assert collect_multiset(job.read()) == collect_multiset(
        customer_retention(parse_orders(history_df), hot_customer_df)
    )


def make_orders_and_customers(
    ids_df: DataFrame, day_expr: str = "id % 700"
) -> tuple[DataFrame, DataFrame]:
    orders_df = orders(ids_df, day_expr).withColumn("customer_id", col("order_id"))
    return orders_df, orders_df.selectExpr(
        "customer_id", "customer_id AS customer_unique_id"
    ).to(CUSTOMERS.schema)


def test_initial_retention_build_shuffles_only_for_join_and_row_numbering(spark):
    orders_df, customers_df = make_orders_and_customers(spark.range(20_000))
    job = IncrementalRetention(Layer(new_scratch_path(spark, "test")))
    with recorded(spark) as metrics:
        job.build(orders_df, customers_df)
    assert sum(metrics.shuffled) < 3.1 * 20_000
    assert collect_multiset(job.read()) == collect_multiset(
        customer_retention(parse_orders(orders_df), customers_df)
    )
