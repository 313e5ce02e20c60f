"""Streaming jobs for payments. Each starts a query or resumes it from the sink's checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.incremental import (
    REVENUE_TOTALS_SCHEMA,
    apply_revenue_delta,
    get_delivered_order_dates,
    compute_revenue_totals,
)
from tillhouse.changes.merging import insert_new_updates
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import seconds_between
from tillhouse.operators.joins import two_sided_salted_join, union_all
from tillhouse.schemas import AMOUNT, LONG, PAYMENTS, TEXT, TIME, schema
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import validate_archived_records
from tillhouse.sources.layer import Transaction
from tillhouse.sources.records import QUARANTINE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.copies import deduplicate_updates
from tillhouse.streaming.sink import Sink

_PAYMENT_WINDOW_SECONDS = 24 * 60 * 60

_MATCH_TABLE_SCHEMAS = {
    "creations": schema(update_id=LONG, order_id=TEXT, changed_at=TIME),
    "payments": schema(
        update_id=LONG, order_id=TEXT, changed_at=TIME, payment_value=AMOUNT
    ),
    "matches": schema(
        order_update_id=LONG,
        order_id=TEXT,
        payment_update_id=LONG,
        payment_value=AMOUNT,
        wait_seconds=LONG,
    ),
}


def load_payments(records: DataFrame, files: DataFrame, sink: Sink) -> StreamingQuery:
    """Append a stream of CSV records to ``payments``, parsing each with the header of its source file.

    Invalid records are written to ``quarantine`` in the same commit instead of failing the stream.
    """
    validated_df = validate_archived_records(files, records, [PAYMENTS]).drop("texts")
    columns_by_table = {
        "payments": ("record_id", "delivery_date", "payments.*"),
        "quarantine": QUARANTINE_COLUMNS,
    }

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            txn.append(
                "payments",
                batch_df.where("fault IS NULL").selectExpr(
                    *columns_by_table["payments"]
                ),
            )
            txn.append(
                "quarantine",
                batch_df.where("fault IS NOT NULL").selectExpr(
                    *columns_by_table["quarantine"]
                ),
            )
        finally:
            batch_df.unpersist()

    table_schemas = {
        name: validated_df.selectExpr(*columns).schema
        for name, columns in columns_by_table.items()
    }
    return sink.start(validated_df, table_schemas, process_batch)


def daily_revenue(
    payments: DataFrame, raw_orders: DataFrame, sink: Sink
) -> StreamingQuery:
    """Aggregate a stream of payments into ``daily_revenue`` by the purchase date of the stored, delivered order.

    Each batch is pre-aggregated per order before the join to orders, which a streaming join would not allow.
    Orders are parsed once at job start, and each batch reads only the orders it references.
    """
    order_dates_table = sink.index(
        "order_dates", get_delivered_order_dates(raw_orders), "order_id"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_revenue_delta(
            txn,
            compute_revenue_totals(
                txn.read(order_dates_table, batch_df.select("order_id")), batch_df
            ),
        )

    return sink.start(
        payments.select("order_id", "payment_value"),
        {"daily_revenue": REVENUE_TOTALS_SCHEMA},
        process_batch,
    )


def hourly_payments(payment_updates: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``hourly_payments``: count and amount of deduplicated updates per ``changed_at`` hour and payment type."""
    hour_start = expr(
        "make_timestamp_ntz(year(changed_at), month(changed_at), day(changed_at), hour(changed_at), 0, 0)"
    )
    totals_df = (
        deduplicate_updates(
            payment_updates.select(
                "update_id",
                hour_start.alias("hour_start"),
                "payment_type",
                "payment_value",
            )
        )
        .groupBy("hour_start", "payment_type")
        .agg(
            count("*").alias("payment_count"),
            sum_money("payment_value").alias("amount"),
        )
    )
    return sink.upsert(totals_df, "hourly_payments", ["hour_start", "payment_type"])


def match_orders(
    order_updates: DataFrame, payment_updates: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``matches``: each order creation event left-joined to its payments in the following 24 hours.

    Spark's stream-stream outer join requires a watermark, and emits an unpaid order only once it can no longer
    be corrected. This job stores both sides instead, emits an unpaid order immediately, and replaces
    that row when a matching payment arrives, however late.
    """
    creations_df = order_updates.where("order_status = 'created'").withColumn(
        "is_payment", lit(False)
    )
    payments_df = payment_updates.withColumn("is_payment", lit(True))
    events_df = union_all([creations_df, payments_df]).select(
        "is_payment", *_MATCH_TABLE_SCHEMAS["payments"].names
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def merge_events(
            table_name: str, condition: str
        ) -> tuple[DataFrame, DataFrame]:
            existing_df = materialize(txn.read(table_name, batch_df.select("order_id")))
            return existing_df, insert_new_updates(
                txn, table_name, batch_df.where(condition), existing_df
            )

        (old_creations_df, new_creations_df), (old_payments_df, new_payments_df) = (
            run_concurrently(
                lambda: merge_events("creations", "NOT is_payment"),
                lambda: merge_events("payments", "is_payment"),
            )
        )
        max_rows = 2 * max(
            txn.tables[name].stored_rows for name in ("creations", "payments")
        )
        new_order_matches_df = _join_creations_to_payments(
            new_creations_df, old_payments_df.unionByName(new_payments_df), max_rows
        )
        matches_df = materialize(
            new_order_matches_df.union(
                _join_creations_to_payments(old_creations_df, new_payments_df, max_rows)
            )
        )
        paid_keys_df = (
            matches_df.select("order_update_id")
            .distinct()
            .withColumn("payment_update_id", lit(None).cast(LONG))
        )
        new_orders_df = new_creations_df.selectExpr(
            "update_id AS order_update_id", "order_id"
        )
        unpaid_df = new_orders_df.join(paid_keys_df, "order_update_id", "anti")
        txn.upsert(
            "matches",
            union_all([matches_df, unpaid_df]),
            ["order_update_id", "payment_update_id"],
            remove=paid_keys_df,
        )

    cluster_columns = {"creations": "order_id", "payments": "order_id"}
    return sink.start(
        events_df.where("order_id IS NOT NULL"),
        _MATCH_TABLE_SCHEMAS,
        process_batch,
        cluster_by=cluster_columns,
    )


def _join_creations_to_payments(
    creations_df: DataFrame, payments_df: DataFrame, max_rows: int
) -> DataFrame:
    """Join on order ID and day, since a payment can only match an order created on the same or the previous day."""
    keyed_creations_df = creations_df.selectExpr(
        "update_id AS order_update_id",
        "order_id",
        "changed_at AS created_at",
        "to_date(changed_at) AS day",
    )
    keyed_payments_df = payments_df.selectExpr(
        "update_id AS payment_update_id",
        "order_id",
        "payment_value",
        "changed_at AS paid_at",
        "explode(array(to_date(changed_at), to_date(changed_at) - 1)) AS day",
    )
    joined_df = two_sided_salted_join(
        keyed_payments_df,
        keyed_creations_df,
        ["order_id", "day"],
        ("payment_update_id", "order_update_id"),
        max_rows,
    )
    wait_seconds = seconds_between("created_at", "paid_at")
    in_window_df = joined_df.where(
        wait_seconds.between(0, _PAYMENT_WINDOW_SECONDS)
    ).withColumn("wait_seconds", wait_seconds.cast(LONG))
    return in_window_df.select(*_MATCH_TABLE_SCHEMAS["matches"].names)
