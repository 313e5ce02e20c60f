"""Entry points that run the change feed jobs on a directory of source tables.

The incremental jobs load the raw tables and then replay the feeds in batches, in arrival order.
"""

import uuid
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes import history
from tillhouse.changes.identities import resolve_identity_groups, with_canonical_persons
from tillhouse.changes.incremental import (
    IncrementalMarts,
    IncrementalOrders,
    IncrementalRetention,
    IncrementalRevenue,
)
from tillhouse.metrics import cohorts, facts
from tillhouse.plans.staging import parse_orders
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.layer import Layer
from tillhouse.sources.replay import DEFAULT_NUM_BATCHES, Replay
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import SourceTables

Job = TypeVar("Job", IncrementalOrders, IncrementalRevenue, IncrementalRetention)

# Dashboard query that references the two marts only by their catalog names.
_MONTHLY_METRICS_SQL = """
    SELECT trunc(date, 'month') AS purchase_month,
           count_if(is_revenue) AS revenue_days,
           CAST(coalesce(sum(daily_revenue), 0) AS DECIMAL(20,2)) AS revenue,
           count(order_seq_num) AS order_count,
           count_if(order_seq_num > 1) AS repeat_orders,
           coalesce(sum(days_since_prev_order), 0) AS gap_days_total
    FROM (
        SELECT order_date, true, daily_revenue, NULL, NULL FROM {marts}.daily_revenue
        UNION ALL
        SELECT purchase_date, false, NULL, order_seq_num, days_since_prev_order FROM {marts}.customer_retention
    ) AS both_marts(date, is_revenue, daily_revenue, order_seq_num, days_since_prev_order)
    GROUP BY ALL"""


def merge_order_updates(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert order updates into the raw orders in batches and return the latest version of each order."""
    tables = SourceTables(spark, data_dir)
    return _run_incremental_job(
        IncrementalOrders, [tables.orders], [tables.order_updates], batches
    ).read()


def incremental_daily_revenue(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the revenue mart after incrementally applying all order and payment updates."""
    tables = SourceTables(spark, data_dir)
    feeds = [tables.order_updates, tables.payment_updates]
    return _run_incremental_job(
        IncrementalRevenue, [tables.orders, tables.payments], feeds, batches
    ).read()


def incremental_customer_retention(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the retention mart after applying all order and account updates, recomputing only affected persons."""
    tables = SourceTables(spark, data_dir)
    feeds = [tables.order_updates, tables.customer_updates]
    return _run_incremental_job(
        IncrementalRetention, [tables.orders, tables.customers], feeds, batches
    ).read()


def incremental_purchase_days(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the cohort, cumulative order count and last order per person and purchase date, updated incrementally."""
    tables = SourceTables(spark, data_dir)
    feeds = [tables.order_updates, tables.customer_updates]
    return _run_incremental_job(
        IncrementalRetention, [tables.orders, tables.customers], feeds, batches
    ).purchase_days()


def query_marts_by_name(
    spark: SparkSession, data_dir: str, marts: str | None = None
) -> DataFrame:
    """Query monthly metrics through the marts' catalog views, after the initial build and after each daily batch.

    ``marts`` is the schema name. It defaults to a unique name to avoid overwriting views in a real warehouse.
    """
    tables = SourceTables(spark, data_dir)
    marts = marts or f"marts_{uuid.uuid4().hex}"
    layer_path = new_scratch_path(spark, "current")
    # Use separate instances so that the dashboard and the job share only the storage path.
    IncrementalMarts(Layer(layer_path)).register(marts)
    job = IncrementalMarts(Layer(layer_path))
    job.build(tables.customers, tables.orders, tables.payments)
    days, feeds = Replay.by_day(
        [tables.customer_updates, tables.order_updates, tables.payment_updates]
    )
    snapshot_rows = []
    for batch_id, day in enumerate([None, *days]):
        if day:
            job.apply(batch_id, *(feed.batch(batch_id - 1) for feed in feeds))
        monthly_metrics = spark.sql(_MONTHLY_METRICS_SQL.format(marts=marts))
        snapshot_rows += [(day, *row) for row in monthly_metrics.collect()]
    return create_small_df(
        spark,
        snapshot_rows,
        f"as_of_date date, {monthly_metrics.schema.toDDL()}".replace(" NOT NULL", ""),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's person id and address."""
    tables = SourceTables(spark, data_dir)
    with Layer(new_scratch_path(spark, "history")).transaction() as txn:
        return txn.replace(
            "customer_history",
            history.build_account_history(tables.customers, tables.customer_updates),
        )


def order_updates_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order update with its account's person id and state as of ``changed_at``."""
    tables = SourceTables(spark, data_dir)
    return history.join_account_as_of(
        tables.order_updates, tables.customers, tables.customer_updates
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each day's updates restated the previously reported revenue for each purchase date."""
    tables = SourceTables(spark, data_dir)
    return history.compute_revenue_restatements(
        tables.orders, tables.payments, tables.order_updates, tables.payment_updates
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, including those from delivered that reverse revenue."""
    tables = SourceTables(spark, data_dir)
    return history.count_status_transitions(tables.orders, tables.order_updates)


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late, duplicate and out-of-order updates per feed, to help decide how long a refresh must wait."""
    tables = SourceTables(spark, data_dir)
    return history.compute_lateness_metrics(
        {
            "customers": tables.customer_updates,
            "orders": tables.order_updates,
            "payments": tables.payment_updates,
        }
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids that have ever shared an account, so that one buyer is not split across cohorts."""
    tables = SourceTables(spark, data_dir)
    return resolve_identity_groups(tables.customers, tables.customer_updates)


def resolved_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention on canonical person ids, so that returning buyers are not counted as new."""
    tables = SourceTables(spark, data_dir)
    customers = with_canonical_persons(tables.customers, tables.customer_updates)
    return cohorts.retention(facts.purchases(parse_orders(tables.orders), customers))


def _run_incremental_job(
    job_type: type[Job],
    raw_tables: list[DataFrame],
    feeds: list[DataFrame],
    batches: int,
) -> Job:
    job = job_type(Layer(new_scratch_path(feeds[0].sparkSession, "current")))
    _, replays = run_concurrently(
        lambda: job.build(*raw_tables), lambda: Replay.by_arrival(feeds, batches)
    )
    for batch_id in range(batches):
        job.apply(batch_id, *(replay.batch(batch_id) for replay in replays))
    return job
