"""Streaming jobs for orders. Each starts a query or resumes it from the sink's checkpoint.

Orders are joined to the stored accounts inside each micro-batch, where hot keys can be detected and salted.
A join in the streaming plan itself would send all orders of a hot account to one task. The accounts table and the
jobs' own tables are clustered, so each batch reads only the rows for the accounts and persons it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import month_start, seconds_between
from tillhouse.metrics.facts import filter_identified_accounts, get_sales
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.operators.ordered import OrderedGroups, max_before
from tillhouse.plans.marts import join_accounts
from tillhouse.plans.staging import parse_orders
from tillhouse.schemas import (
    DATE,
    DELIVERED,
    INTEGER,
    LONG,
    PERSON_KEY,
    TEXT,
    TIME,
    schema,
)
from tillhouse.sources.layer import Transaction
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.copies import deduplicate_updates
from tillhouse.streaming.sink import Sink

SESSION_GAP_SECONDS = 1_800

_ACTIVITY_SCHEMA = schema(
    customer_unique_id=TEXT,
    cohort_month=DATE,
    order_count=LONG,
    last_purchase_date=DATE,
    prev_purchase_date=DATE,
    days_since_prev_order=INTEGER,
)
_SESSIONS_SCHEMA = schema(
    customer_unique_id=TEXT, session_start=TIME, session_end=TIME, order_count=LONG
)


def order_state(order_updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``order_state``: each order's latest update, update count and first delivery time."""
    latest_struct = struct(
        col("changed_at").alias("last_changed_at"),
        col("update_id").alias("last_update_id"),
        "order_status",
        "customer_id",
    )
    valid_df = order_updates.where("order_id IS NOT NULL")
    states_df = (
        deduplicate_updates(
            valid_df.select(
                "update_id", "changed_at", "order_id", "order_status", "customer_id"
            )
        )
        .groupBy("order_id")
        .agg(
            F.max(latest_struct).alias("latest"),
            count("*").alias("update_count"),
            expr(
                f"min(IF(order_status = '{DELIVERED}', changed_at, NULL)) AS first_delivered_at"
            ),
        )
    )
    latest_columns = (
        f"latest.{name}"
        for name in ("last_update_id", "last_changed_at", "order_status", "customer_id")
    )
    flattened_df = states_df.select(
        "order_id", *latest_columns, "update_count", "first_delivered_at"
    )
    return sink.upsert(flattened_df, "order_state", ["order_id"])


def customer_activity(
    raw_orders: DataFrame, customers: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``customer_activity``: each person's cohort, order count, last two purchase dates and the gap between them."""
    accounts_table = _index_accounts(customers, sink)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        purchases_df = _join_person_key(batch_df, txn, accounts_table)
        daily_counts_df = materialize(
            purchases_df.groupBy(PERSON_KEY, "purchase_date").agg(
                count("*").alias("orders")
            )
        )
        existing_df = txn.read("customer_activity", daily_counts_df.select(PERSON_KEY))
        # The stored row is sufficient state: unpivot it into its last two purchases, with all others dated to the cohort start.
        existing_counts_df = existing_df.selectExpr(
            PERSON_KEY,
            "stack(3, last_purchase_date, 1L, prev_purchase_date, 1L, cohort_month, order_count - 2)",
        ).toDF(*daily_counts_df.columns)
        txn.upsert(
            "customer_activity",
            _summarize_activity(daily_counts_df.union(existing_counts_df)),
            [PERSON_KEY],
        )

    return sink.start(
        _parse_sales(raw_orders),
        {"customer_activity": _ACTIVITY_SCHEMA},
        process_batch,
        cluster_by={"customer_activity": PERSON_KEY},
    )


def purchase_sessions(
    raw_orders: DataFrame,
    customers: DataFrame,
    sink: Sink,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain ``sessions``: sequences of a person's purchases that are at most ``gap_seconds`` apart.

    Each batch is merged with the stored sessions within ``gap_seconds`` of its time range for that person, so
    a late order can bridge two sessions. Spark's ``session_window`` would require a watermark, and would send all
    purchases of a high-volume house account to one task.
    """
    accounts_table = _index_accounts(customers, sink)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_sessions_df = materialize(
            _join_person_key(batch_df, txn, accounts_table)
            .groupBy(PERSON_KEY, col("purchased_at").alias("session_start"))
            .agg(
                F.max("purchased_at").alias("session_end"),
                count("*").alias("order_count"),
            )
        )
        time_ranges_df = new_sessions_df.groupBy(PERSON_KEY).agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        existing_df = txn.read("sessions", new_sessions_df.select(PERSON_KEY))
        max_rows = txn.tables["sessions"].stored_rows
        gap = greatest(
            seconds_between("session_end", "earliest"),
            seconds_between("latest", "session_start"),
        )
        affected_df = salted_join(
            existing_df,
            time_ranges_df,
            [PERSON_KEY],
            ["session_start"],
            at_most=max_rows,
        ).where(gap <= gap_seconds)
        affected_df = materialize(affected_df.select(*_SESSIONS_SCHEMA.names))
        merged_df = _merge_sessions(
            union_all([new_sessions_df, affected_df]), gap_seconds
        )
        txn.upsert(
            "sessions", merged_df, [PERSON_KEY, "session_start"], remove=affected_df
        )

    return sink.start(
        _parse_sales(raw_orders),
        {"sessions": _SESSIONS_SCHEMA},
        process_batch,
        cluster_by={"sessions": PERSON_KEY},
    )


def _parse_sales(raw_orders: DataFrame) -> DataFrame:
    return get_sales(parse_orders(raw_orders)).select(
        "order_id", "customer_id", "purchased_at", "purchase_date"
    )


def _index_accounts(customers: DataFrame, sink: Sink) -> str:
    return sink.index(
        "accounts",
        filter_identified_accounts(customers).select("customer_id", PERSON_KEY),
        "customer_id",
    )


def _join_person_key(
    sales_df: DataFrame, txn: Transaction, accounts_table: str
) -> DataFrame:
    return join_accounts(
        sales_df, txn.read(accounts_table, sales_df.select("customer_id")), [PERSON_KEY]
    )


def _summarize_activity(daily_counts_df: DataFrame) -> DataFrame:
    """Aggregate daily order counts into one row per person. Each collected list is bounded by the number of dates."""
    summary_df = (
        daily_counts_df.where("purchase_date IS NOT NULL AND orders > 0")
        .groupBy(PERSON_KEY)
        .agg(
            month_start(F.min("purchase_date")).alias("cohort_month"),
            F.sum("orders").alias("order_count"),
            expr(
                "slice(sort_array(collect_list(struct(purchase_date, orders)), false), 1, 2) AS newest"
            ),
        )
    )
    with_dates_df = summary_df.withColumns(
        {
            "last_purchase_date": expr("newest[0].purchase_date"),
            "prev_purchase_date": expr(
                "get(newest, IF(newest[0].orders > 1, 0, 1)).purchase_date"
            ),
        }
    )
    return with_dates_df.withColumn(
        "days_since_prev_order", datediff("last_purchase_date", "prev_purchase_date")
    )


def _merge_sessions(sessions_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each person's sessions that overlap or are at most ``gap_seconds`` apart."""
    is_new_session = isnull("reached") | (
        seconds_between("reached", "session_start") > gap_seconds
    )
    new_session_start = when(is_new_session, col("session_start"))
    return (
        OrderedGroups.of(sessions_df, [PERSON_KEY], ["session_start", "session_end"])
        .with_columns(reached=max_before("session_end"))
        .with_columns(opened=max_before(new_session_start))
        .rows.groupBy(
            PERSON_KEY, coalesce(new_session_start, "opened").alias("session_start")
        )
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
        )
    )
