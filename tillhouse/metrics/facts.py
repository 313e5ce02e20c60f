"""Base datasets and definitions shared by all metrics.

- A *sale* is a delivered order with a purchase timestamp.
- A *purchase* is a sale whose account belongs to a known *customer* (``customer_unique_id``, or ``PERSON_KEY``).
- An order's *value* is the sum of its payments, without deduplicating identical ones; zero if it has none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lag, lead, max_by, struct, to_date

from tillhouse.functions.numbers import to_money, sum_money
from tillhouse.functions.times import month_start
from tillhouse.plans.marts import filter_delivered, join_accounts
from tillhouse.schemas import PERSON_KEY


def get_sales(orders: DataFrame) -> DataFrame:
    """Return timestamped delivered orders, with ``purchased_at``, ``purchase_date`` and ``purchase_month``."""
    purchase_date = to_date("order_purchase_timestamp")
    return (
        filter_delivered(orders)
        .where("order_purchase_timestamp IS NOT NULL")
        .withColumns(
            {
                "purchase_date": purchase_date,
                "purchase_month": month_start(purchase_date),
            }
        )
        .withColumnRenamed("order_purchase_timestamp", "purchased_at")
        .drop("order_status")
    )


def aggregate_order_totals(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate payments to one row per order, with ``payment_count``, ``order_value`` and any ``extra_aggs``.

    Joining this instead of the payments needs no extra shuffle and avoids join fan-out.
    """
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        sum_money("payment_value").alias("order_value"),
        *extra_aggs
    )


def get_paid_sales(
    orders: DataFrame, payments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the sales that have a payment, with the columns from :func:`aggregate_order_totals`."""
    return get_sales(orders).join(
        aggregate_order_totals(payments, *extra_aggs), "order_id"
    )


def with_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``order_value`` to every order, using zero for unpaid orders."""
    totals = aggregate_order_totals(payments).select("order_id", "order_value")
    return orders.join(totals, "order_id", "left").withColumn(
        "order_value", to_money("order_value")
    )


def with_account_columns(
    orders: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Left join account ``columns`` onto orders. They are null if the account ID is null or unmatched."""
    return join_accounts(orders, customers, columns, "left")


def filter_identified_accounts(customers: DataFrame) -> DataFrame:
    """Return the accounts with a non-null ``customer_unique_id``."""
    return customers.where(isnotnull(PERSON_KEY))


def purchases(
    orders: DataFrame, customers: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Return one row per purchase, with its customer, ``customer_state`` and, if ``payments`` is given, its value."""
    purchased = get_sales(
        join_accounts(
            orders,
            filter_identified_accounts(customers),
            [PERSON_KEY, "customer_state"],
        )
    )
    return purchased if payments is None else with_order_value(purchased, payments)


def get_purchases_from_mart(customer_retention: DataFrame) -> DataFrame:
    """Return purchases from the stored retention mart, avoiding a join for cohort metrics that need no order values."""
    return customer_retention.select(PERSON_KEY, "order_id", "purchase_date").dropna()


def purchase_days(purchased: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per customer and purchase date, with the ``orders`` count and any ``extra_aggs``.

    Also adds ``previous_date``, ``next_date``, ``first_date`` and ``last_date``. Aggregating by day first
    limits each window partition to one row per calendar day, even for the most active customer.
    """
    daily_purchases = purchased.groupBy(PERSON_KEY, "purchase_date").agg(
        count("*").alias("orders"), *extra_aggs
    )
    customer_window = Window.partitionBy(PERSON_KEY).orderBy("purchase_date")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_purchases.withColumns(
        {
            "previous_date": lag("purchase_date").over(customer_window),
            "next_date": lead("purchase_date").over(customer_window),
            "first_date": F.min("purchase_date").over(unbounded_window),
            "last_date": F.max("purchase_date").over(unbounded_window),
        }
    )


def build_buyers(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per customer with at least one purchase.

    Includes ``first_date``, ``last_date``, ``order_count``, ``account_count``, ``total_value`` and
    ``last_state``, the state of the account used for the latest purchase, with ties broken by highest
    order ID. Sales are pre-aggregated per account to avoid skew in the join.
    """
    account_totals = (
        with_order_value(get_sales(orders), payments)
        .groupBy("customer_id")
        .agg(
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
            count("*").alias("order_count"),
            F.sum("order_value").alias("total_value"),
            F.max(struct("purchased_at", "order_id")).alias("latest"),
        )
    )
    return (
        account_totals.join(filter_identified_accounts(customers), "customer_id")
        .groupBy(PERSON_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("order_count").alias("order_count"),
            count("*").alias("account_count"),
            sum_money("total_value").alias("total_value"),
            max_by("customer_state", "latest").alias("last_state"),
        )
    )
