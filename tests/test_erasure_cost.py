"""Tests for the shuffle cost of erasing a few persons from large tables, with auto-broadcast disabled."""

import pytest

from tests.events import recorded
from tests.support import collect_multiset, new_session
from tillhouse.plans import erasure
from tillhouse.schemas import CUSTOMERS, ORDERS, PERSON_KEY
from tillhouse.sources.warehouse import Warehouse

ROWS = 60_000


@pytest.fixture(scope="module")
def spark(spark):
    return new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def customers(spark):
    """Return two accounts per person, plus two accounts with a null person key."""
    columns = (
        "concat('c', id) AS customer_id",
        f"concat('u', nullif(id DIV 2, 0)) AS {PERSON_KEY}",
    )
    return spark.range(ROWS).selectExpr(*columns).to(CUSTOMERS.schema)


def test_erasure_avoids_full_table_shuffle(spark, customers):
    def make_orders(customer_id_expr: str):
        return (
            spark.range(ROWS)
            .selectExpr("string(id) AS order_id", f"{customer_id_expr} AS customer_id")
            .to(ORDERS.schema)
        )

    warehouse = Warehouse.temporary(spark)
    warehouse.raw.start_over(
        {"customers": customers, "orders": make_orders("concat('c', nullif(id, 0))")}
    )
    persons_df = spark.range(1, 201).selectExpr(f"concat('u', id) AS {PERSON_KEY}")
    with recorded(spark) as metrics:
        result = erasure.erase(warehouse, persons_df)
    assert sorted(result.tables) == [
        ("raw.customers", 400, 0, ROWS - 400),
        ("raw.orders", 0, 400, ROWS),
    ]
    assert collect_multiset(warehouse.raw.read("customers")) == collect_multiset(
        customers.join(persons_df, PERSON_KEY, "anti").to(CUSTOMERS.schema)
    )
    assert collect_multiset(warehouse.raw.read("orders")) == collect_multiset(
        make_orders("IF(id = 1 OR id > 401, concat('c', id), NULL)")
    )
    assert sum(metrics.shuffled) < ROWS / 4


def test_find_inactive_persons_checks_all_their_accounts_without_full_table_shuffle(
    spark, customers
):
    # Accounts c2 and c3 belong to u1, c4 and c5 to u2, and so on.
    timestamp_expr = "CASE WHEN id IN (3, 4, 5) THEN 'soon' WHEN id < 9 THEN '2022-6-30 23:59' ELSE '2022-7-1' END"
    orders_df = spark.range(ROWS).selectExpr(
        "concat('c', id) AS customer_id",
        f"{timestamp_expr} AS order_purchase_timestamp",
    )
    with recorded(spark) as metrics:
        assert collect_multiset(
            erasure.find_inactive_persons(customers, orders_df, "2022-07-01")
        ) == {("u1",): 1, ("u3",): 1}
    assert sum(metrics.shuffled) < ROWS / 4
