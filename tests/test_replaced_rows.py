"""Test that tables are read without a shuffle when their writers record which rows they replace."""

import random
from collections import Counter

import pytest

from tests.events import recorded
from tests.support import collect_multiset, new_session
from tests.test_batch_cost import make_orders_and_customers, orders, payments, updates
from tillhouse.changes.incremental import IncrementalMarts, IncrementalRetention
from tillhouse.plans.marts import customer_retention
from tillhouse.plans.staging import parse_orders
from tillhouse.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tillhouse.sources import layer as layer_module
from tillhouse.sources.catalog import Views
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.layer import Layer


@pytest.fixture(scope="module")
def spark(spark):
    return new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_renumbering_writes_long_history_once_and_view_reads_without_shuffle(
    spark, layer
):
    ids = spark.range(40_000)
    empty_payments = payments(spark.range(0))
    hot_customer = spark.sql(
        "SELECT 'house' AS customer_id, 'shop' AS customer_unique_id"
    ).to(CUSTOMERS.schema)
    job = IncrementalMarts(layer)
    job.register("renumbered")
    job.build(hot_customer, orders(ids), empty_payments)
    cancellation = updates(orders(ids.where("id = 0"), status="canceled"), ORDERS)
    batch = (
        updates(hot_customer.limit(0), CUSTOMERS),
        cancellation,
        updates(empty_payments, PAYMENTS),
    )
    with recorded(spark) as apply_metrics:
        job.apply(0, *batch)
    with recorded(spark) as read_metrics:
        actual = collect_multiset(spark.table("renumbered.customer_retention"))
    assert actual == collect_multiset(
        customer_retention(parse_orders(orders(ids.where("id > 0"))), hot_customer)
    )
    assert sum(read_metrics.shuffled) == 0
    assert sum(apply_metrics.shuffled) < 2 * 40_000 + 10_000
    assert sum(apply_metrics.written) < 40_000 + 5_000


def test_purchase_days_are_read_without_shuffle_after_order_dates_change(spark, layer):
    ids = spark.range(200)
    initial_orders, customers = make_orders_and_customers(ids, "0")
    redated_orders, _ = make_orders_and_customers(ids.where("id < 50"), "1")
    job = IncrementalRetention(layer)
    job.build(initial_orders, customers)
    job.apply(
        0, updates(redated_orders, ORDERS), updates(customers.limit(0), CUSTOMERS)
    )
    with recorded(spark) as read_metrics:
        actual = collect_multiset(job.purchase_days())
    merged_orders, _ = make_orders_and_customers(ids, "id < 50")
    expected_mart = customer_retention(parse_orders(merged_orders), customers)
    assert actual == collect_multiset(
        expected_mart.select(
            "customer_unique_id",
            "purchase_date",
            "cohort_month",
            "order_seq_num",
            "order_id",
        )
    )
    assert sum(read_metrics.shuffled) == 0


def test_later_order_on_same_day_is_numbered_after_existing_orders(spark, layer):
    existing_orders = orders(spark.range(3), "0")
    customer = spark.sql(
        "SELECT 'house' AS customer_id, 'shop' AS customer_unique_id"
    ).to(CUSTOMERS.schema)
    noon_order = orders(spark.range(3, 4)).replace("2022-01-04", "2022-01-01 12:00:00")
    job = IncrementalRetention(layer)
    job.build(existing_orders, customer)
    job.apply(0, updates(noon_order, ORDERS), updates(customer.limit(0), CUSTOMERS))
    assert collect_multiset(job.purchase_days().select("orders_so_far")) == {(4,): 1}
    assert collect_multiset(job.read()) == collect_multiset(
        customer_retention(parse_orders(existing_orders.union(noon_order)), customer)
    )


def test_upserts_with_replaced_rows_match_reference_across_compaction_and_vacuum(
    spark, layer, monkeypatch
):
    monkeypatch.setattr(layer_module, "MAX_PARTS", 3)
    rng = random.Random(4)
    keys = [None, "", *"abcdefghijklmnopqrstuvwxyz"]
    rows_by_key = {key: [(key, -value) for value in range(100)] for key in keys}

    def to_df(rows):
        return create_small_df(spark, rows, "key string, value int").coalesce(1)

    layer.register(Views("noted"))
    layer.start_over(
        {"keyed": to_df(row for group in rows_by_key.values() for row in group)},
        {"keyed": "key"},
    )
    for step in range(9):
        rows = [(rng.choice(keys[:6]), step) for _ in range(step % 4)]
        deleted_keys = keys[3:] if step == 4 else rng.sample(keys[:6], 2 if step else 0)
        changed_groups = dict.fromkeys(deleted_keys, []) | {
            key: [row for row in rows if row[0] == key] for key, _ in rows
        }
        # One upsert does not record its replaced rows, forcing readers to fall back to merging by key.
        replaced_df = (
            None
            if step == 7
            else to_df((key, 0) for key in changed_groups).select("key")
        )
        with layer.transaction() as txn:
            txn.upsert(
                "keyed",
                to_df(rows),
                ["key"],
                to_df((key, 0) for key in deleted_keys),
                replaced_df,
            )
        rows_by_key |= changed_groups
        assert layer.free(keep=1) == []
        expected = Counter(row for group in rows_by_key.values() for row in group)
        assert (
            collect_multiset(Layer(layer.location).read("keyed"))
            == collect_multiset(spark.table("noted.keyed"))
            == expected
        )
