"""Entry points that run the models on a directory of source tables.

Each returns its predictions and stores its metrics for :func:`tillhouse.models.quality.read_quality_metrics`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.metrics import cohorts, facts
from tillhouse.models import delivery, linkage, repurchase, revenue, segments
from tillhouse.models.quality import ModelResult, write_quality_metrics
from tillhouse.plans.staging import parse_orders
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

logger = logging.getLogger(__name__)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of making no purchase in the next 90 days, backtested on the last 90 days."""
    tables = SourceTables(spark, data_dir)
    return _report_model_result(
        "churn_scores",
        tables,
        repurchase.churn_scores(_build_purchases_with_value(tables)),
    )


def repeat_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each person's purchase count for the next 180 days, backtested on the last 180 days."""
    tables = SourceTables(spark, data_dir)
    return _report_model_result(
        "repeat_purchase_forecast",
        tables,
        repurchase.order_forecast(_build_purchases_with_value(tables)),
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    tables = SourceTables(spark, data_dir)
    buyers = facts.build_buyers(
        parse_orders(tables.orders), tables.customers, tables.payments
    )
    return _report_model_result(
        "customer_clusters", tables, segments.rfm_clusters(buyers)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily revenue per state, backtested on a period whose deliveries have settled."""
    tables = SourceTables(spark, data_dir)
    forecast = revenue.forecast_revenue(
        parse_orders(tables.orders), tables.payments, tables.customers
    )
    return _report_model_result("revenue_forecast", tables, forecast)


def delivery_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's delivery time in days as of purchase, backtested on the most recent orders."""
    tables = SourceTables(spark, data_dir)
    return _report_model_result(
        "delivery_time_estimates",
        tables,
        delivery.estimate_delivery_days(tables.orders, tables.customers),
    )


def link_anonymous_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account without a person ID to a likely person or its own synthetic ID."""
    tables = SourceTables(spark, data_dir)
    links = linkage.link_accounts(tables.customers, parse_orders(tables.orders))
    return _report_model_result("link_anonymous_accounts", tables, links)


def linked_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention, counting each anonymous account as its linked person or as a separate buyer."""
    tables = SourceTables(spark, data_dir)
    customers = materialize(
        linkage.with_resolved_persons(
            tables.customers, link_anonymous_accounts(spark, data_dir)
        )
    )
    return cohorts.retention(facts.purchases(parse_orders(tables.orders), customers))


def _build_purchases_with_value(tables: SourceTables) -> DataFrame:
    return facts.purchases(
        parse_orders(tables.orders), tables.customers, tables.payments
    )


def _report_model_result(
    name: str, tables: SourceTables, result: ModelResult
) -> DataFrame:
    logger.info("Quality of %s: %s", name, dict(result.quality))
    write_quality_metrics(tables.spark, name, tables.folder, result.quality)
    return result.predictions
