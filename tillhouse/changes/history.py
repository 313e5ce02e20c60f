"""Historical analysis of change feeds: row versions, status transitions, restatements and lateness."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    struct,
    to_date,
)

from tillhouse.functions.numbers import to_money, sum_money, safe_divide
from tillhouse.functions.times import seconds_between, try_parse_date
from tillhouse.operators.calendars import cumulative_window
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import (
    OrderedGroups,
    lead_row,
    max_before,
    lag_row,
    row_number,
)
from tillhouse.schemas import CUSTOMERS, DELIVERED, PERSON_KEY

_ACCOUNT_ATTRIBUTES = CUSTOMERS.columns[1:]


def build_account_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's person id and address, with version numbers and validity periods.

    The raw row is the initial version and has a null ``valid_from``. Among updates with the same ``changed_at``,
    only the highest ``update_id`` is kept. No-op updates do not create a version.
    """
    versions = _build_account_timeline(customers, updates).withColumnRenamed(
        "changed_at", "valid_from"
    )
    numbered_versions = (
        OrderedGroups.of(versions, ["customer_id"], ["is_update", "valid_from"])
        .with_columns(before=lag_row("details"))
        .where("before IS NULL OR NOT (before.details <=> details)")
        .with_columns(number=row_number(), after=lead_row("valid_from"))
    )
    return numbered_versions.rows.selectExpr(
        "customer_id",
        "details.*",
        "CAST(number AS INT) AS version_num",
        "valid_from",
        "after.valid_from AS valid_to",
        "after IS NULL AS is_current",
    )


def join_account_as_of(
    order_updates: DataFrame, customers: DataFrame, customer_updates: DataFrame
) -> DataFrame:
    """Enrich each order update with its account's person id and state as of ``changed_at``.

    The as-of join sorts account versions and order updates into one timeline per account and takes the
    latest version preceding each order update. This avoids joining every update to every version.
    """
    versions = _build_account_timeline(customers, customer_updates).selectExpr(
        "customer_id",
        "is_update",
        "changed_at",
        "false AS is_order",
        f"struct(changed_at, is_update, details.{PERSON_KEY}, details.customer_state) AS version",
    )
    order_events = order_updates.select(
        "update_id", "order_id", "customer_id", "changed_at"
    ).distinct()
    timeline = union_all(
        [
            versions,
            order_events.withColumns({"is_update": lit(True), "is_order": lit(True)}),
        ]
    )
    groups = OrderedGroups.of(
        timeline, ["customer_id"], ["is_update", "changed_at", "is_order", "update_id"]
    )
    return (
        groups.with_columns(account=max_before("version"))
        .rows.where("is_order")
        .selectExpr(
            "update_id",
            "order_id",
            "customer_id",
            "CASE account.is_update WHEN true THEN 'update' WHEN false THEN 'raw' ELSE 'none' END AS version_source",
            f"account.{PERSON_KEY}",
            "account.customer_state",
        )
    )


def count_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions between each pair of order statuses, treating null as a distinct status."""
    initial_statuses = orders.selectExpr(
        "order_id", "order_status", "false AS is_update"
    )
    status_updates = updates.selectExpr(
        "order_id", "order_status", "true AS is_update", "changed_at", "update_id"
    )
    versions = union_all(
        [initial_statuses, status_updates.where("order_id IS NOT NULL").distinct()]
    )
    groups = OrderedGroups.of(
        versions, ["order_id"], ["is_update", "changed_at", "update_id"]
    )
    transitions = (
        groups.with_columns(before=lag_row("order_status"))
        .rows.where("before IS NOT NULL AND NOT (before.order_status <=> order_status)")
        .groupBy(
            col("before.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return transitions.withColumn(
        "share", safe_divide("transition_count", from_status_total)
    )


def compute_revenue_restatements(
    orders: DataFrame,
    payments: DataFrame,
    order_updates: DataFrame,
    payment_updates: DataFrame,
) -> DataFrame:
    """Compute how each day's updates restated the previously reported revenue for each purchase date.

    To avoid rebuilding the mart for every day, each order is evaluated only on days when it received
    an update. Each such day reverses the order's previous revenue and books its current revenue.
    """
    order_revenue = _order_revenue_by_arrival(
        orders, payments, order_updates, payment_updates
    ).withColumn(
        "before",
        lag("now").over(Window.partitionBy("order_id").orderBy("received_date")),
    )
    entries_expr = "stack(2, now.order_date, now.paid, before.order_date, -before.paid) AS (order_date, amount)"
    deltas = (
        order_revenue.selectExpr("received_date", entries_expr)
        .where("amount IS NOT NULL")
        .groupBy("received_date", "order_date")
        .agg(sum_money("amount").alias("difference"))
    )
    return (
        deltas.withColumn(
            "total",
            F.sum("difference").over(
                cumulative_window("received_date", ["order_date"])
            ),
        )
        .where("received_date IS NOT NULL AND difference != 0")
        .select(
            "received_date",
            "order_date",
            to_money(col("total") - col("difference")).alias("revenue_before"),
            to_money("total").alias("revenue_after"),
        )
    )


def compute_lateness_metrics(
    feeds: Mapping[str, DataFrame], tolerance_seconds: int = 3_600
) -> DataFrame:
    """Compute total, distinct, late and out-of-order update counts and the maximum delay per feed and received date.

    An update is out of order (``overtaken_count``) if another was received strictly earlier with a ``changed_at``
    more than ``tolerance_seconds`` later. A watermark with that threshold would have dropped it.
    """
    events = union_all(
        df.select(lit(name).alias("feed"), "received_at", "changed_at", "update_id")
        for name, df in feeds.items()
    )
    distinct_updates = events.groupBy(*events.columns).count()
    # Ties on received_at sort by changed_at, so simultaneous updates are never out of order relative to each other.
    groups = OrderedGroups.of(
        distinct_updates, ["feed"], ["received_at", "changed_at", "update_id"]
    )
    delay = seconds_between("changed_at", "received_at")
    return (
        groups.with_columns(newest_change=max_before("changed_at"))
        .rows.groupBy("feed", to_date("received_at").alias("received_date"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("update_count"),
            (F.max(delay) * 1_000_000).cast("long").alias("max_delay_micros"),
            count_if(delay > tolerance_seconds).alias("late_count"),
            count_if(
                seconds_between("changed_at", "newest_change") > tolerance_seconds
            ).alias("overtaken_count"),
        )
    )


def _order_revenue_by_arrival(
    orders: DataFrame,
    payments: DataFrame,
    order_updates: DataFrame,
    payment_updates: DataFrame,
) -> DataFrame:
    """Return a revenue snapshot per order and received date.

    ``now`` holds the purchase date and cumulative payments if the order is delivered, and is null otherwise.
    Rows from the raw layer have a null ``received_date``, which sorts first.
    """
    received_date = to_date("received_at").alias("received_date")
    state_cols = [
        (col("order_status") == DELIVERED).alias("earns"),
        try_parse_date("order_purchase_timestamp").alias("order_date"),
    ]
    null_version = [
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("long").alias("update_id"),
    ]
    events = union_all(
        [
            orders.select(
                "order_id", struct(*null_version, *state_cols).alias("version")
            ),
            order_updates.select(
                "order_id",
                received_date,
                struct("changed_at", "update_id", *state_cols).alias("version"),
            ),
            payments.select("order_id", "payment_value"),
            payment_updates.select(
                "update_id", "order_id", received_date, "payment_value"
            )
            .distinct()
            .drop("update_id"),
        ]
    )
    # Aggregate to one row per order and day, so window partition size is bounded by the number of days.
    daily_events = (
        events.where("order_id IS NOT NULL")
        .groupBy("order_id", "received_date")
        .agg(F.max("version").alias("version"), F.sum("payment_value").alias("paid"))
    )
    running_window = cumulative_window("received_date", ["order_id"])
    snapshots = daily_events.withColumns(
        {
            "version": F.max("version").over(running_window),
            "paid": to_money(F.sum("paid").over(running_window)),
        }
    )
    return snapshots.withColumn(
        "now", expr("IF(version.earns, struct(version.order_date, paid), NULL)")
    )


def _build_account_timeline(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the raw account rows with the latest update per account and ``changed_at``."""
    details = struct(*_ACCOUNT_ATTRIBUTES)
    deduped_updates = (
        updates.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "changed_at")
        .agg(
            max_by(details, "update_id").alias("details"), lit(True).alias("is_update")
        )
    )
    initial_versions = customers.select(
        "customer_id", details.alias("details"), lit(False).alias("is_update")
    )
    return union_all([initial_versions, deduped_updates])
