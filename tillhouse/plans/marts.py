"""Build the daily revenue and customer retention marts from the staging layer."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, datediff, to_date

from tillhouse.functions.times import month_start
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import OrderedGroups, min_before, lag_row, row_number
from tillhouse.operators.skew import HeavyKeyObserver, KeyCounts
from tillhouse.plans.lineage import record_origin, warn_if_stale
from tillhouse.plans.mart_changes import record_changes
from tillhouse.schemas import DELIVERED, PERSON_KEY, TOTAL
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import COMPRESSION_OPTIONS, materialize
from tillhouse.sources.warehouse import Warehouse

# The staging tables that each mart is built from.
MART_SOURCES = {
    "daily_revenue": ("orders", "payments"),
    "customer_retention": ("orders", "customers"),
}


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return the delivered orders, the only ones that count towards revenue and purchases."""
    return orders.where(col("order_status") == DELIVERED)


def join_accounts(
    orders: DataFrame,
    customers: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Enrich each order with ``columns`` from its account. A left join keeps orders with a null or unknown account.

    Both sides grow with sales, so there is no broadcast hint, and heavy keys such as a house account are
    salted. Call this before other joins so that skew detection scans only the orders, or pass the
    orders' per-account ``counts``.
    """
    accounts = customers.select("customer_id", *columns)
    return salted_join(
        orders, accounts, ["customer_id"], ["order_id"], how, counts=counts
    )


def daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the payments of delivered orders by purchase date, sorted ascending with nulls last.

    Days without such a payment are omitted, and a day with only null amounts has null revenue.
    Payments are pre-aggregated per order, which needs no extra shuffle, so each order contributes
    one row to the join however many payments it has.
    """
    order_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return (
        filter_delivered(orders)
        .join(order_totals, "order_id")
        .groupBy(to_date("order_purchase_timestamp").alias("order_date"))
        .agg(F.sum("paid").cast(TOTAL).alias("daily_revenue"))
        .orderBy(asc_nulls_last("order_date"))
    )


def customer_retention(
    orders: DataFrame, customers: DataFrame, account_counts: KeyCounts | None = None
) -> DataFrame:
    """Return each delivered order of a known account with its cohort, sequence number and days since the previous order.

    A person's orders are sorted by purchase time, nulls last, then by order id. Accounts with a null person id
    are treated as one person. That group and the house account are too skewed for a regular window. If the
    ``account_counts`` recorded during staging are provided, both are detected without a sampling job.
    """
    matched_orders = join_accounts(
        filter_delivered(orders), customers, [PERSON_KEY], counts=account_counts
    )
    matched_orders = matched_orders.select(
        PERSON_KEY, "order_id", "order_purchase_timestamp"
    )
    observer = account_counts and HeavyKeyObserver(
        matched_orders, [PERSON_KEY], ["order_id"], account_counts.rows
    )
    purchases = materialize(
        observer.watched if observer else matched_orders, COMPRESSION_OPTIONS
    )
    dated_purchases = purchases.withColumn(
        "purchase_date", to_date("order_purchase_timestamp")
    )
    sort_cols = ["order_purchase_timestamp", "order_id"]
    order_histories = OrderedGroups.of(
        dated_purchases, [PERSON_KEY], sort_cols, counts=observer and observer.counts
    )
    sequenced_orders = order_histories.with_columns(
        order_seq_num=row_number(),
        before=lag_row("purchase_date"),
        first_date=min_before("purchase_date"),
    )
    return sequenced_orders.rows.select(
        month_start(coalesce("first_date", "purchase_date")).alias("cohort_month"),
        PERSON_KEY,
        datediff("purchase_date", "before.purchase_date").alias(
            "days_since_prev_order"
        ),
        "order_id",
        "order_seq_num",
        col("before.purchase_date").alias("prev_purchase_date"),
        "purchase_date",
    )


def rebuild_marts(
    warehouse: Warehouse,
    run_date: datetime.date | None = None,
    log_changes: bool = True,
) -> None:
    """Atomically rebuild both marts from the stored staging tables.

    If ``run_date`` and ``log_changes`` are set, the changes are logged under that date in the same commit.
    """
    staging_snapshot = warehouse.staging.snapshot()
    previous_marts = warehouse.marts.snapshot()
    account_counts = staging_snapshot.tables["orders"].notes.get("account_counts")

    def write_revenue() -> None:
        txn.replace(
            "daily_revenue",
            daily_revenue(
                *map(staging_snapshot.read_bucketed, MART_SOURCES["daily_revenue"])
            ),
        )

    def write_retention() -> None:
        orders = staging_snapshot.read("orders")
        customers = staging_snapshot.read("customers")
        txn.replace(
            "customer_retention",
            customer_retention(
                orders, customers, account_counts and KeyCounts(*account_counts)
            ),
        )

    with warehouse.marts.transaction() as txn:
        run_concurrently(write_revenue, write_retention)
        for mart, sources in MART_SOURCES.items():
            record_origin(
                txn, mart, run_date, [staging_snapshot.tables[name] for name in sources]
            )
            warn_if_stale(f"marts.{mart}", txn.tables[mart])
        if run_date and log_changes:
            record_changes(previous_marts, txn, run_date)
