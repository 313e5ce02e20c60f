"""How much the daily job moves. The files, sound and faulty, are made up for the tests."""

from collections import Counter
from decimal import Decimal

import pytest

from tests import shop
from tests.events import recorded
from tests.support import collect_multiset, collect_rows, new_session
from tillhouse.operators.skew import MAX_GROUP_ROWS_SETTING
from tillhouse.plans.marts import customer_retention, rebuild_marts
from tillhouse.plans.refresh import refresh
from tillhouse.sources import buckets
from tillhouse.sources.warehouse import Warehouse

NUM_ORDERS = 12_000


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch):
    """Return a warehouse with lowered size thresholds, so small files get the same query plans as large ones."""
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.sources.bucketing.maxBuckets": "23",
        "spark.sql.files.maxPartitionBytes": "30k",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        MAX_GROUP_ROWS_SETTING: "1000",
    }
    return Warehouse(new_session(spark, conf), str(tmp_path / "ware house's"))


def name(number: int) -> str:
    return f"{number * 0x9E3779B97F4A7C15F39CC0605CEDC835 % 2**128:032x}"


def orders_file(order=name, account=lambda number: f"c{number % 8}") -> str:
    lines = (
        f"{order(n)},{account(n)},delivered,2024-1-{n % 28 + 1}"
        for n in range(NUM_ORDERS)
    )
    return "\n".join([shop.ORDERS_CSV.partition("\n")[0], *lines])


def test_refresh_shuffles_orders_by_key_only_during_load(warehouse, tmp_path):
    with recorded(warehouse.spark) as metrics:
        assert (
            refresh(warehouse, shop.write_source_files(tmp_path / "files")).outcome
            == "succeeded"
        )
    order_id_exchange = "Exchange hashpartitioning(order_id"
    load_plan, staging_plan = (
        " ".join(plan)
        for plan in metrics.plans
        if any(node.startswith(order_id_exchange) for node in plan)
    )
    assert len(metrics.steps(order_id_exchange)) == 2
    assert "FileScan text" in load_plan and "order_status" in load_plan
    assert "payment_value" in staging_plan and "order_status" not in staging_plan

    assert collect_multiset(warehouse.marts.read("daily_revenue")) == Counter(
        shop.EXPECTED_DAILY_REVENUE
    )
    assert collect_multiset(warehouse.marts.read("customer_retention")) == Counter(
        shop.EXPECTED_CUSTOMER_RETENTION
    )
    assert warehouse.spark.sql("SHOW TABLES IN default LIKE 'tillhouse*'").isEmpty()


def test_heavily_duplicated_key_is_rejected_without_task_skew(warehouse, tmp_path):
    orders_csv = orders_file(
        lambda number: name(number) if number % 3 else "same", account=name
    )
    with recorded(warehouse.spark) as metrics:
        report = refresh(
            warehouse,
            shop.write_source_files(tmp_path / "files", orders=orders_csv),
            retries=0,
        )
    assert report.reason.endswith(f"'same' occurs in {NUM_ORDERS // 3} records")
    assert max(metrics.received + metrics.scanned) < NUM_ORDERS / 6


def test_skewed_payments_are_aggregated_before_joining_orders(warehouse, tmp_path):
    lines = (
        f"{'o01' if number % 4 else name(number)},{name(number)[:30]},1"
        for number in range(NUM_ORDERS)
    )
    source_dir = shop.write_source_files(
        tmp_path / "files",
        payments="\n".join(["order_id,payment_type,payment_value", *lines]),
    )
    with recorded(warehouse.spark) as metrics:
        refresh(warehouse, source_dir)
    assert collect_rows(
        warehouse.marts.read("daily_revenue").select("daily_revenue")
    ) == [(Decimal(NUM_ORDERS * 3 // 4),)]
    assert max(metrics.received + metrics.scanned) < NUM_ORDERS / 4


def test_marts_salt_hot_customer_using_key_counts_from_staging(warehouse, tmp_path):
    customer_lines = "".join(f"c{number},u{number}\n" for number in range(300))
    orders_csv = orders_file(
        account=lambda number: f"c{number % 300 if number % 3 else 0}"
    )
    source_dir = shop.write_source_files(
        tmp_path / "files",
        orders=orders_csv,
        customers=f"customer_id,customer_unique_id\n{customer_lines}",
    )
    refresh(warehouse, source_dir)

    reopened = Warehouse(warehouse.spark, warehouse.location.path)
    with recorded(warehouse.spark) as metrics:
        rebuild_marts(reopened)
    assert all(
        "InsertInto" in plan
        for plan in map(" ".join, metrics.plans)
        if "FileScan" in plan
    )
    assert any(
        "_salt" in node
        for node in metrics.steps("Exchange hashpartitioning(customer_id")
    )
    assert max(metrics.received) < NUM_ORDERS / 3
    expected_df = customer_retention(
        reopened.staging.read("orders"), reopened.staging.read("customers")
    )
    assert collect_multiset(
        reopened.marts.read("customer_retention")
    ) == collect_multiset(expected_df)
