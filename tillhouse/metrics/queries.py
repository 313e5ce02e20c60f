"""Entry points that compute each metric from a directory of source tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.metrics import cohorts, customers, estimates, facts, fulfilment, revenue
from tillhouse.plans import marts
from tillhouse.plans.staging import parse_orders
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with moving averages and running totals."""
    return revenue.daily_trend(_build_revenue_mart(SourceTables(spark, data_dir)))


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose revenue is more than twice or less than half the baseline for that weekday."""
    return revenue.detect_anomalies(_build_revenue_mart(SourceTables(spark, data_dir)))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, order count and mean order value, with month-over-month and year-over-year growth."""
    tables = SourceTables(spark, data_dir)
    return revenue.monthly_growth(parse_orders(tables.orders), tables.payments)


def revenue_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of the week, for timing campaigns and scheduling the daily refresh off-peak."""
    tables = SourceTables(spark, data_dir)
    return revenue.by_hour_of_week(parse_orders(tables.orders), tables.payments)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts for every combination of month, state and payment type, with all subtotals."""
    tables = SourceTables(spark, data_dir)
    return revenue.cube(parse_orders(tables.orders), tables.payments, tables.customers)


def top_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue in each state."""
    tables = SourceTables(spark, data_dir)
    return revenue.top_cities(
        parse_orders(tables.orders), tables.payments, tables.customers
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's delivered orders by payment method or combination of methods."""
    tables = SourceTables(spark, data_dir)
    return revenue.method_mix(parse_orders(tables.orders), tables.payments)


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule of instalment amounts due for each purchase month."""
    tables = SourceTables(spark, data_dir)
    return revenue.installments(parse_orders(tables.orders), tables.payments)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly order counts and revenue into first orders, repeat orders and unidentified buyers."""
    tables = SourceTables(spark, data_dir)
    return revenue.revenue_by_buyer_segment(
        parse_orders(tables.orders), tables.payments, tables.customers
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort that buys again in each later calendar month."""
    return cohorts.retention(_build_purchases(SourceTables(spark, data_dir)))


def repeat_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their total number of purchases."""
    return cohorts.order_count_distribution(
        _build_purchases(SourceTables(spark, data_dir))
    )


def cohort_churn(
    spark: SparkSession,
    data_dir: str,
    inactive_days: int = cohorts.INACTIVE_DAYS,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Return the share of each monthly cohort that has been inactive for more than ``inactive_days``."""
    return cohorts.churn(
        _build_purchases(SourceTables(spark, data_dir)), inactive_days, as_of
    )


def cohort_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's point-in-time churn at every month end."""
    return cohorts.churn_history(_build_purchases(SourceTables(spark, data_dir)))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's cumulative revenue per customer by month offset."""
    tables = SourceTables(spark, data_dir)
    return cohorts.lifetime_value(
        facts.purchases(parse_orders(tables.orders), tables.customers, tables.payments)
    )


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's active customers as new, retained or reactivated, along with those who lapsed."""
    return cohorts.monthly_flow(_build_purchases(SourceTables(spark, data_dir)))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of distinct customers who bought in the trailing 1, 7, 30 and 90 days."""
    return cohorts.rolling_active(_build_purchases(SourceTables(spark, data_dir)))


def purchase_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days between a customer's consecutive purchases by cohort, with exact percentiles."""
    return cohorts.gap_percentiles(_build_purchases(SourceTables(spark, data_dir)))


def second_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for time to second order, accounting for right-censoring of recent buyers."""
    return cohorts.second_order_survival(
        _build_purchases(SourceTables(spark, data_dir))
    )


def repeat_rate_by_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90-day repeat rates by the first order's customer state and voucher use."""
    tables = SourceTables(spark, data_dir)
    return cohorts.repeat_rate_by_first_order(
        parse_orders(tables.orders), tables.customers, tables.payments
    )


def repeat_rate_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat rates in the 90 days after the first order was delivered, by whether it was on time."""
    tables = SourceTables(spark, data_dir)
    return fulfilment.repeat_rate_by_first_delivery(tables.orders, tables.customers)


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer across all their accounts: first and last purchase, orders, spend and order interval."""
    return customers.lifetime_summary(_build_buyers(SourceTables(spark, data_dir)))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 for recency, frequency and monetary value."""
    return customers.rfm_scores(_build_buyers(SourceTables(spark, data_dir)))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cumulative revenue share per customer percentile, highest spenders first."""
    return customers.spend_concentration(_build_buyers(SourceTables(spark, data_dir)))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized order fact table, partitioned by purchase month, and return it."""
    tables = SourceTables(spark, data_dir)
    facts_df = fulfilment.build_order_facts(
        tables.orders, tables.customers, tables.payments
    )
    with Warehouse.temporary(spark).marts.transaction() as txn:
        # Rebalancing gives each month a few large files, and splits a month that is too large for one task.
        return txn.replace(
            "order_facts",
            facts_df.hint("rebalance", "purchase_month"),
            partition_by=["purchase_month"],
        )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's orders that were approved, handed to the carrier, delivered or cancelled."""
    return fulfilment.monthly_funnel(SourceTables(spark, data_dir).orders)


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late delivery rates by month and state."""
    tables = SourceTables(spark, data_dir)
    return fulfilment.delivery_times(tables.orders, tables.customers)


def order_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the hours taken by approval, carrier handover and delivery each month, to identify bottlenecks."""
    return fulfilment.step_durations(SourceTables(spark, data_dir).orders)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open (purchased but undelivered) orders and of those already overdue."""
    return fulfilment.daily_backlog(SourceTables(spark, data_dir).orders)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per month and state, and use them to estimate distinct buyers at every grouping level."""
    sketches = estimates.build_buyer_sketches(
        _build_purchases(SourceTables(spark, data_dir))
    )
    with Warehouse.temporary(spark).marts.transaction() as txn:
        return estimates.estimate_distinct_buyers(
            txn.replace("buyer_sketches", sketches)
        )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value in each state."""
    tables = SourceTables(spark, data_dir)
    return estimates.order_value_quantiles(
        tables.orders, tables.payments, tables.customers
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 0.1% of all delivered orders, such as house accounts and resellers."""
    tables = SourceTables(spark, data_dir)
    return estimates.frequent_buyers(tables.orders, tables.customers)


def sample_customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of customers as a small raw layer, and return its orders."""
    tables = SourceTables(spark, data_dir)
    sample_layer = Warehouse.temporary(spark).raw
    estimates.sample_persons(
        tables.customers, tables.orders, tables.payments, sample_layer
    )
    orders = facts.with_account_columns(
        sample_layer.read("orders"), sample_layer.read("customers"), PERSON_KEY
    )
    return orders.join(
        facts.aggregate_order_totals(sample_layer.read("payments")), "order_id", "left"
    ).select(
        "order_id",
        "customer_id",
        PERSON_KEY,
        expr("coalesce(payment_count, 0) AS payment_count"),
    )


def _build_revenue_mart(tables: SourceTables) -> DataFrame:
    return marts.daily_revenue(parse_orders(tables.orders), tables.payments)


def _build_purchases(tables: SourceTables) -> DataFrame:
    return facts.purchases(parse_orders(tables.orders), tables.customers)


def _build_buyers(tables: SourceTables) -> DataFrame:
    return facts.build_buyers(
        parse_orders(tables.orders), tables.customers, tables.payments
    )
