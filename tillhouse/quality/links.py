"""Referential integrity checks across customers, orders and payments. Foreign keys are not enforced on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, to_date, when

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import month_start, try_parse_time
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.plans.marts import join_accounts
from tillhouse.schemas import DELIVERED, PAYMENTS


def find_orphan_records(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find the orders, payments and accounts that the marts' inner joins silently drop."""
    payment_counts = payments.groupBy("order_id").count()
    joined = orders.select("order_id", lit(True).alias("is_order")).join(
        payment_counts, "order_id", "full"
    )
    order_payment_orphans = joined.where(
        "is_order IS NULL OR count IS NULL"
    ).selectExpr(
        "IF(is_order, 'order_without_payment', 'payment_without_order') AS problem",
        "order_id AS entity_id",
        "coalesce(count, 1) AS row_count",
    )
    orders_without_customer = (
        _with_account_flag(orders, customers)
        .where("has_account IS NULL")
        .selectExpr(
            "'order_without_customer' AS problem",
            "order_id AS entity_id",
            "1L AS row_count",
        )
    )
    customers_without_order = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "anti"
    ).selectExpr(
        "'customer_without_order' AS problem",
        "customer_id AS entity_id",
        "1L AS row_count",
    )
    return union_all(
        [order_payment_orphans, orders_without_customer, customers_without_order]
    )


def reconcile_payments(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate all raw payments by purchase month and category: both marts, revenue only, or an exclusion reason."""
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payments"), F.sum("payment_value").alias("paid")
    )
    orders_with_month = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        month_start(to_date(try_parse_time("order_purchase_timestamp"))).alias(
            "purchase_month"
        ),
        lit(True).alias("is_order"),
    )
    category = (
        when(isnull("is_order"), "no_order")
        .when(isnull("order_status"), "no_status")
        .when(col("order_status") != DELIVERED, "not_delivered")
        .when(isnull("has_account"), "revenue_only")
        .otherwise("both_marts")
    )
    return (
        payment_totals.join(
            _with_account_flag(orders_with_month, customers), "order_id", "left"
        )
        .groupBy(category.alias("bucket"), "purchase_month")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("order_id").alias("order_count"),
            sum_money("paid").alias("amount"),
        )
    )


def find_irregular_payment_sequences(payments: DataFrame) -> DataFrame:
    """Find orders whose n payments are not numbered 1 to n, and total the amount on their duplicate rows.

    Most orders have a single payment numbered 1 and are filtered out first. The rest are aggregated in stages
    (identical rows, then sequence number, then order), so no stage has to hold all payments of one order.
    """
    payments = payments.where("order_id IS NOT NULL")
    order_stats = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.max("payment_sequential").alias("top")
    )
    candidates = order_stats.where("payment_count > 1 OR NOT (top <=> 1)").drop("top")
    row_counts = (
        salted_join(payments, candidates, ["order_id"])
        .groupBy(*PAYMENTS.columns, "payment_count")
        .count()
    )
    sequence_stats = row_counts.groupBy(
        "order_id", "payment_count", "payment_sequential"
    ).agg(
        F.sum("count").alias("rows"),
        expr("sum(count - 1) AS copies"),
        expr("sum(payment_value * (count - 1)) AS copied"),
    )
    summary = sequence_stats.groupBy("order_id", "payment_count").agg(
        expr("sum(IF(payment_sequential IS NULL, rows, 0)) AS null_numbers"),
        expr("sum(IF(payment_sequential IS NULL, 0, rows - 1)) AS repeated_numbers"),
        expr(
            "payment_count - count_if(payment_sequential BETWEEN 1 AND payment_count) AS missing_numbers"
        ),
        F.sum("copies").alias("copy_count"),
        sum_money("copied").alias("copy_amount"),
    )
    return summary.where("missing_numbers > 0")


def _with_account_flag(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return join_accounts(
        orders, customers.withColumn("has_account", lit(True)), ["has_account"], "left"
    )
